"""Plans for tables that grow: none is sent whole to every task, and wide runner rows are exchanged once."""

import re

import pytest

from furlong.analysis import audit, conditions, forecast, form, records, strength
from furlong.plans import marts, queries
from furlong.sources import scan
from furlong.sources.scan import Sources
from furlong.sources.schemas import SOURCES
from tests.helpers import frame

ANALYSES = {
    "horse_strength": strength.scored_runs,
    "past_performance": form.past_performance,
    "tip_mark_record": records.tip_mark_record,
    "win_forecast": lambda src: forecast.features(src)[0],
    "winning_conditions": conditions.winning_conditions,
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Every source with one made-up row."""
    root = str(tmp_path_factory.mktemp("sources"))
    for name, schema in SOURCES.items():
        key = schema.fieldNames()[0]
        frame(spark, name, [{key: "202401060101010101"}]).write.parquet(f"{root}/{name}.parquet")
    return root


def sent_tables(plan: str) -> list[str]:
    """Scans below a broadcast, up to the next join."""
    found, depth = [], None
    for line in plan.splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and (at <= depth or "Join" in line):
            depth = None
        if "BroadcastExchange" in line:
            depth = at
        elif depth is not None and "FileScan" in line:
            found.append(line.strip())
    return found


@pytest.mark.parametrize("name", ANALYSES)
def test_no_growing_table_is_sent_to_all_tasks(spark, stored, name):
    plan = ANALYSES[name](Sources(spark, stored))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and not sent_tables(plan)


@pytest.mark.parametrize("name", ["past_performance", "winning_conditions"])
def test_joined_tables_are_not_sent_to_all_tasks_either(spark, stored, name):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(2 ** 62))
    try:
        plan = ANALYSES[name](Sources(spark, stored))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def operators(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from operators(plan.children().apply(i))


def test_conditions_exchange_narrow_entries(spark, stored):
    plan = conditions.winning_conditions(Sources(spark, stored))._jdf.queryExecution().executedPlan().initialPlan()
    assert max(x.output().size() for x in operators(plan) if x.nodeName() == "Exchange") <= 20


def test_large_groups_of_copies_are_collapsed_and_others_numbered(spark, stored, monkeypatch):
    monkeypatch.setattr(marts, "MANY", 3)
    ids = ["202401060101010101"] * 3 + ["202401060101010102"] * 2
    rows = marts.collapse_large_groups(frame(spark, "kol_den2", [{"race_code_uma_kol": i} for i in ids]))
    assert sorted((r.race_code_uma_kol[-2:], r._copies) for r in rows.collect()) == [("01", 3), ("02", 1), ("02", 1)]


@pytest.fixture
def many_rows(spark, monkeypatch):
    """One stored row counts as more than a task takes, and no table as small enough to be sent to all tasks."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 0.5)
    yield
    spark.conf.set(limit, before)


def kept_exchanges(rows) -> set[str]:
    """First keys of the exchanges whose partitions Spark does not merge."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"Exchange hashpartitioning\((\w+)#[^\n]*REPARTITION_BY_NUM", plan))


def test_audited_tables_are_dealt_and_stay_apart(spark, stored, many_rows):
    found = audit.audited_keys(Sources(spark, stored))
    assert set(found) == set(audit.NEEDS)
    for rows in found.values():
        assert "key" in kept_exchanges(rows) and "Union" not in rows._jdf.queryExecution().executedPlan().toString()


def test_previous_starts_are_dealt(spark, stored, many_rows):
    assert kept_exchanges(queries.q_transition_flags(spark, stored)) == {"race_code_kol", "ketto_toroku_bango"}


def test_finishers_are_dealt(spark, stored, many_rows):
    assert kept_exchanges(queries.q_filter_finishers(spark, stored)) == {"race_code_uma_kol"}


def test_offspring_are_dealt(spark, stored, many_rows):
    rows = records.stallion_record(Sources(spark, stored))
    assert kept_exchanges(rows) == {"race_code_uma_kol", "race_code_kol", "ketto_toroku_bango"}


def test_finishers_with_their_races_are_dealt(spark, stored, many_rows):
    assert kept_exchanges(queries.q_join_runner_race(spark, stored)) == {"race_code_uma_kol", "_join_key"}
