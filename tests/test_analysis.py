"""Ratings, forecasts, records and the audit on small made-up tables, and against exact solutions."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.analysis import audit, conditions, forecast, form, records, speed, strength
from furlong.sources.scan import Sources
from tests.helpers import frame


def race_id(day: str, number: int = 1) -> str:
    return f"{day}01010{number:02d}01"[:16].ljust(16, "0")


def sources(spark, **tables) -> Sources:
    """Sources with these rows; tables that are not named are empty."""
    src = Sources(spark, "unused")
    for name in ("kol_den1", "kol_den2", "kol_sei1", "kol_sei2", "kol_ket", "kol_com1", "races_uma_odds_kol", "races_uma_odds_jvd_new"):
        src._frames[name] = frame(spark, name, tables.get(name, []))
    return src


def entries(races: dict[str, dict[str, str | None]]) -> dict[str, list[dict]]:
    """Entries and results of races: day to horse to finish; None has no result."""
    den2, sei2 = [], []
    for day, field in races.items():
        for i, (horse, finish) in enumerate(field.items(), 1):
            runner = f"{race_id(day)}{i:02d}"
            den2.append({"race_code_uma_kol": runner, "ketto_toroku_bango": horse, "kaisai_nengappi": day[:8], "umaban": f"{i:02d}"})
            if finish is not None:
                sei2.append({"race_code_uma_kol": runner, "kakutei_chakujun": finish})
    return {"kol_den2": den2, "kol_sei2": sei2}


def test_one_race_of_two(spark):
    tables = entries({"20240101": {"A": "01", "B": "02"}, "20240102": {"A": "01"}, "20240103": {"A": "00", "B": "01"}})
    tables["kol_den2"] += tables["kol_den2"][:1]
    got = {r[0]: (r.runs, round(r.rating, 1)) for r in strength.horse_strength(sources(spark, **tables)).collect()}
    assert got == {"A": (1, 125.0), "B": (1, 75.0)}
    assert strength.horse_strength(sources(spark)).count() == 0


def test_ratings_equal_a_dense_solution(spark):
    pick = np.random.default_rng(4)
    races = {f"2024{m:02d}{d:02d}": {f"h{h}": f"{pick.integers(1, 6):02d}" for h in pick.permutation(30)[:pick.integers(2, 9)]}
             for m in range(1, 6) for d in range(1, 9)}
    horses = sorted({h for field in races.values() for h in field})
    a, b = np.eye(len(horses)), np.zeros(len(horses))
    for field in races.values():
        finish = np.array([int(f) for f in field.values()])
        score = ((finish[:, None] < finish).sum(1) + ((finish[:, None] == finish).sum(1) - 1) / 2) / (len(finish) - 1)
        own = np.zeros((len(field), len(horses)))
        own[np.arange(len(field)), [horses.index(h) for h in field]] = 1
        own -= own.mean(axis=0)
        a, b = a + own.T @ own, b + own.T @ (score - score.mean())
    got = {r[0]: r.rating for r in strength.horse_strength(sources(spark, **entries(races))).collect()}
    assert set(got) == set(horses)
    assert np.abs(np.array([got[h] for h in horses]) - 100 * (1 + np.linalg.solve(a, b))).max() < 0.05
    assert abs(np.mean(list(got.values())) - 100) < 0.01


def test_runs_of_the_same_day_are_not_past(spark):
    tables = entries({"20240101": {"A": "03"}, "20240105x": {"A": "01"}, "20240105y": {"A": "02"}, "20240109": {"A": None}})
    for row, number in zip(tables["kol_den2"][1:3], (1, 2)):
        row["race_code_uma_kol"] = f"2024010501010{number}0101"
    for row, entry in zip(tables["kol_sei2"][1:3], tables["kol_den2"][1:3]):
        row["race_code_uma_kol"] = entry["race_code_uma_kol"]
    rows = {r[0]: r for r in form.past_performance(sources(spark, **tables)).collect()}
    same_day = [rows[f"2024010501010{n}0101"] for n in (1, 2)]
    assert all((r.runs, r.wins, r.top3, r.days_since_last, r.last5) == (1, 0, 1, 4, [3]) for r in same_day)
    last = next(r for k, r in rows.items() if k.startswith("20240109"))
    assert (last.runs, last.wins, last.top3, last.days_since_last, last.last5) == (3, 1, 3, 4, [2, 1, 3])
    assert next(r for k, r in rows.items() if k.startswith("20240101")).last5 == []


@pytest.fixture(scope="module")
def tables(spark, root):
    return Sources(spark, os.path.join(root, "sf0.01"))


def test_forecast_ignores_results_of_the_day_and_later(spark, tables):
    """The later results are turned round, which is made up to see that no earlier chance changes."""
    before = {r[0]: r for r in forecast.win_forecast(spark, tables).collect()}
    days = sorted({k[:8] for k, r in before.items() if r.split == "holdout"})
    day, altered = days[len(days) // 2], Sources(spark, tables.root)
    altered._frames["kol_sei2"] = tables.sei2.selectExpr(
        "race_code_uma_kol", f"if(substr(race_code_uma_kol, 1, 8) >= '{day}', lpad(cast(19 - cast(kakutei_chakujun as int) as string), 2, '0'), "
        "kakutei_chakujun) as kakutei_chakujun", *[f"`{c}`" for c in tables.sei2.columns[2:] if c != "kakutei_chakujun"])
    after = {r[0]: r for r in forecast.win_forecast(spark, altered).collect()}
    assert set(after) == set(before) and {r.split for r in before.values()} == {"holdout", "upcoming"}
    early = [k for k in before if k[:8] <= day]
    assert early and all(abs(before[k].win_probability - after[k].win_probability) < 1e-9 for k in early)
    assert any(abs(before[k].win_probability - after[k].win_probability) > 1e-6 for k in before if k[:8] > day)


def test_forecast_beats_equal_chances(spark, tables):
    races, winners = {}, {}
    for r in forecast.win_forecast(spark, tables).where("split = 'holdout'").collect():
        races.setdefault(r.race_code_kol, {})[r.race_code_uma_kol] = r.win_probability
    for r in tables.sei2.where("kakutei_chakujun = '01'").select("race_code_uma_kol").collect():
        winners.setdefault(r[0][:16], []).append(r[0])
    assert all(min(p.values()) > 0 and abs(sum(p.values()) - 1) < 1e-6 for p in races.values())
    told = [(-np.log(p[winners[k][0]]), np.log(len(p))) for k, p in races.items() if len(winners.get(k, [])) == 1]
    loss, equal = np.mean(told, axis=0)
    assert len(told) >= 30 and loss <= 0.85 * equal


def test_forecast_without_any_run_race_gives_equal_chances(spark):
    got = forecast.win_forecast(spark, sources(spark, **entries({"20240101": {"A": None, "B": None}}))).collect()
    assert [(r.split, round(r.win_probability, 6)) for r in got] == [("upcoming", 0.5)] * 2


def test_a_dead_heat_pays_each_winner_its_own_price(spark):
    tables = entries({"20240101": {"A": "01", "B": "01", "C": "03", "D": "00"}})
    tables["kol_sei2"][3]["tansho_ninkijun"] = "34"
    tables["kol_sei1"] = [{"race_code_kol": race_id("20240101"), "tansho1_umaban": "01", "tansho1_haraimodoshikin": "240", "tansho2_umaban": "2",
                           "tansho2_haraimodoshikin": "310", "fukusho1_umaban": "03", "fukusho1_haraimodoshikin": "bad"}]
    row, = records.tip_mark_record(sources(spark, **tables)).collect()
    assert (row.race_year, row.starters, row.wins, row.top3, row.win_payout, row.place_payout) == ("2024", 3, 2, 3, 550, 0)
    assert row.win_return == pytest.approx(550 / 300)


def test_one_stallion_in_two_roles(spark):
    tables = entries({"20240101": {"A": "01", "B": "05"}})
    pedigree = {"ketto_toroku_bango_kol": "A", "ketto1_f_hanshoku_toroku_bango": "S", "ketto1_f_bamei": "old", "ketto5_mf_hanshoku_toroku_bango": "S",
                "ketto5_mf_bamei": "new"}
    tables["kol_ket"] = [pedigree, pedigree, {"ketto_toroku_bango_kol": "B", "ketto1_f_hanshoku_toroku_bango": ""}]
    got = sorted(tuple(r) for r in records.stallion_record(sources(spark, **tables)).collect())
    assert got == [("S", role, None, None, "old", 1, 1, 1, 1) for role in ("母父", "父")]


def test_audit_names_every_finding(spark, tmp_path):
    tables = entries({"20240101": {"A": "01", "B": "02"}})
    den2 = tables["kol_den2"]
    den2 += [den2[0], {**den2[1], "bamei": "another name"}]
    tables["kol_den1"] = [{"race_code_kol": race_id("20240101")}, {"race_code_kol": race_id("20240109")}]
    tables["kol_ket"] = [{"ketto_toroku_bango_kol": "Z"}] * 2
    src = sources(spark, **tables)
    got = {r.table_name: tuple(r)[1:] for r in audit.source_audit(src, str(tmp_path / "audit")).collect()}
    assert got["kol_den2"] == (4, 2, 1, 1, 0) and got["kol_den1"] == (2, 2, 0, 0, 1) and got["kol_ket"] == (2, 1, 1, 0, 2)
    assert got["kol_com1"] == (0, 0, 0, 0, 0) and len(got) == 8
    found = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "audit" / "findings")).collect())
    assert found == sorted([("kol_den1", race_id("20240109"), "no entry of the race"), *[("kol_ket", "Z", "no entry of the horse")] * 2,
                            *[("kol_den2", den2[1]["race_code_uma_kol"], "different rows for one key")] * 2])


def test_median_figure_of_each_track_and_day_is_100(spark, tables):
    figures = speed.speed_figures(tables).join(speed.timed_races(tables), F.substring("race_code_uma_kol", 1, 16) == F.col("race_code_kol"))
    medians = [r[1] for r in figures.groupBy("track").agg(F.median("speed_figure")).collect()]
    assert len(medians) > 5 and all(abs(m - 100) < 1e-9 for m in medians)


def test_a_second_faster_than_the_day(spark):
    tables = entries({"20240101": {"A": "01", "B": "02", "C": "03", "D": "00", "E": "04"}})
    for row, time in zip(tables["kol_sei2"], ("1340", "1360", "1380", "1300", "bad")):
        row["soha_time"] = time
    race = race_id("20240101")
    tables["kol_den1"] = [{"race_code_kol": race, "kaisai_nengappi": "20240101", "kyori": "2000"}]
    tables["kol_sei1"] = [{"race_code_kol": race, "track_code1_dirtsiba": "1"}]
    got = {r[0][-2:]: tuple(r)[1:] for r in speed.speed_figures(sources(spark, **tables)).collect()}
    assert got == {"01": (94.0, 96.0, 101.0), "02": (96.0, 96.0, 100.0), "03": (98.0, 96.0, 99.0)}


def test_conditions_count_starters_alone_and_in_pairs(spark):
    """Two runners at equal odds, one scratched; the untimed hill worker scores no point and takes none from the others."""
    tables = entries({"20240101": {"A": "01", "B": "02", "C": "00"}})
    for row, time in zip(tables["kol_den2"], ("12.5", None, "11.0")):
        row |= {"chokyoshi_code": "T", "keibajo_code": "05", "chokyo1_flag": "1", "chokyo1_course": "坂", "chokyo1_1f": time, "chokyo1_4f": "bad"}
    for row, popularity in zip(tables["kol_sei2"], ("01", None, "34")):
        row |= {"tansho_odds": "0020", "tansho_ninkijun": popularity}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in conditions.winning_conditions(sources(spark, **tables)).collect()}
    assert got["chokyoshi_code", "T", None, None] == (2, 1, 1.0, 1.0, math.sqrt(0.5))
    assert got["chokyoshi_code", "T", "keibajo_code", "05"] == got["chokyoshi_code", "T", None, None]
    assert got["shirushi_point", "0", None, None][:2] == (2, 1) and ("keibajo_code", "05", None, None) not in got
    tables["kol_den2"][2]["chokyo1_1f"] = "13.0"
    got = {tuple(r)[:4]: tuple(r)[4:6] for r in conditions.winning_conditions(sources(spark, **tables)).collect()}
    assert got["shirushi_point", "1", None, None] == (1, 1) and got["shirushi_point", "0", None, None] == (1, 0)
