"""Records over all run races: of stallions by their offspring, and of the tip marks against the payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.analysis.form import entries_with_finish, finishes
from furlong.functions import codes
from furlong.functions.columns import decode, race_prefix
from furlong.operators import marks, runner, workout
from furlong.plans import marts
from furlong.sources.scan import Sources, dealt

#: A stallion's part in a pedigree, with the columns that name it.
ROLES = {"父": "ketto1_f", "母父": "ketto5_mf"}


def stallions(pedigrees: DataFrame) -> DataFrame:
    """One row per horse, role and stallion: horse, role, stallion_id and name.  Missing ids name nobody."""
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(f"{c}_hanshoku_toroku_bango").alias("stallion_id"),
                               F.col(f"{c}_bamei").alias("name")) for role, c in ROLES.items()])
    return pedigrees.select(F.col("ketto_toroku_bango_kol").alias("ketto_toroku_bango"), F.inline(roles)).where("stallion_id != ''")


def stallion_record(src: Sources) -> DataFrame:
    """Starts, wins and places of each stallion's offspring, as sire and as dam's sire, by surface and distance class.

    A start counts once for either role, however often the pedigree is repeated.  Starts are summed up per horse
    before its stallions are joined, so a popular stallion gathers one row per horse.
    """
    surface = src.sei1.select("race_code_kol", decode("track_code1_dirtsiba", codes.SURFACE).alias("track_code1_dirtsiba_label"))
    finish, kind = F.col("finish"), ["track_code1_dirtsiba_label", "kyori_kubun"]
    starts = (entries_with_finish(src).where("finish is not null").join(surface, "race_code_kol", "left")
              .groupBy("ketto_toroku_bango", *kind).agg(F.count("*").alias("starts"), F.count_if(finish == 1).alias("wins"),
                                                        F.count_if(finish <= 3).alias("top3")))
    known = stallions(src.ket)
    names = known.groupBy("stallion_id").agg(F.max("name").alias("stallion_name"))
    horses = known.groupBy("ketto_toroku_bango", "role").agg(F.max("stallion_id").alias("stallion_id"))
    return (dealt(starts, src.size("kol_den2"), "ketto_toroku_bango").join(horses, "ketto_toroku_bango").groupBy("stallion_id", "role", *kind)
            .agg(F.count("*").alias("horses"), *[F.sum(c).alias(c) for c in ("starts", "wins", "top3")])
            .join(names, "stallion_id").select("stallion_id", "role", *kind, "stallion_name", "horses", "starts", "wins", "top3"))


def marked_entries(src: Sources) -> DataFrame:
    """Every runner id once, as last delivered, with its tip mark, race year and horse number."""
    columns = ["ketto_toroku_bango", "kaisai_nengappi", "umaban"]
    slots = marts.latest_deliveries(workout.with_selected_slot(src.den2).select(
        "race_code_uma_kol", "modified", *columns, "chokyo_basho", "chokyo_course", "sel_6f", "sel_4f", "sel_1f"))
    odds = src.odds_forecast.withColumnRenamed("RaceUmaCode", "race_code_uma_kol")
    rows = slots.join(odds, "race_code_uma_kol", "left").withColumn("race_code_kol", race_prefix("race_code_uma_kol"))
    return marks.with_marks(rows.repartition("race_code_kol")).select(
        "race_code_uma_kol", "race_code_kol", "umaban", F.substring("kaisai_nengappi", 1, 4).alias("race_year"), "shirushi_shirushi_label")


def tip_mark_record(src: Sources) -> DataFrame:
    """Per year and tip mark: how many marked runners started, won and placed, and what 100 yen on each returned.

    Payouts are those for the runner's own horse number, whatever its finish, so dead heats are paid rightly.
    Unmarked starters form the group without a mark.
    """
    scratched = F.coalesce(F.col("tansho_ninkijun").isin("34", "35"), F.lit(False))
    ran = src.sei2.where(~scratched).select("race_code_uma_kol").join(finishes(src.sei2), "race_code_uma_kol", "left")
    win, place = runner.own_number_payouts()
    rows = (marked_entries(src).join(ran, "race_code_uma_kol").join(src.sei1, "race_code_kol", "left")
            .select("race_year", "shirushi_shirushi_label", "finish", win.alias("win"), place.alias("place")))
    found = rows.groupBy("race_year", "shirushi_shirushi_label").agg(
        F.count("*").alias("starters"), F.count_if(F.col("finish") == 1).alias("wins"), F.count_if(F.col("finish") <= 3).alias("top3"),
        F.sum("win").alias("win_payout"), F.sum("place").alias("place_payout"))
    return found.select("*", *[(F.col(f"{c}_payout") / (100 * F.col("starters"))).alias(f"{c}_return") for c in ("win", "place")])
