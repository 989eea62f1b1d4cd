"""What is known of a horse before a race day: its runs, wins, places and latest finishes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from furlong.functions.columns import parse_int, parse_ymd, race_prefix
from furlong.operators import race
from furlong.sources.scan import Sources, dealt, growing

DAY = "kaisai_nengappi"
#: Finishes that a form guide shows.
SHOWN = 5


def current_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """One row per runner id with these columns, as in the delivery with the greatest `modified` (NULL lowest).

    A maximum over a struct is combined before the shuffle, however often an entry was delivered.
    """
    latest = F.max(F.struct("modified", *columns)).alias("latest")
    return entries.groupBy("race_code_uma_kol").agg(latest).select(
        "race_code_uma_kol", race_prefix("race_code_uma_kol").alias("race_code_kol"), *[F.col(f"latest.{c}") for c in columns])


def finishes(results: DataFrame) -> DataFrame:
    """`finish` of every runner that finished: an integer position of at least 1."""
    return results.select("race_code_uma_kol", parse_int("kakutei_chakujun").alias("finish")).where("finish >= 1")


def entries_with_finish(src: Sources) -> DataFrame:
    """Every runner id once, with horse, day, distance class and `finish` (NULL unless it finished)."""
    card = src.den1.select("race_code_kol", race.distance_class(parse_int("kyori")).alias("kyori_kubun"))
    size, runner_id = src.size("kol_den2"), "race_code_uma_kol"
    entries = current_entries(src.den2, "ketto_toroku_bango", DAY).join(dealt(finishes(src.sei2), size, runner_id), runner_id, "left")
    return growing(dealt(entries, size, "race_code_kol").join(card, "race_code_kol", "left"))


def record_before(entries: DataFrame, *keys: str) -> DataFrame:
    """For each value of `keys` and each of its days: runs, wins, top3 and the last day with a run, all before that day.

    Days are summed up first, so a window holds at most one row per day, however many entries share a key.
    """
    finish = F.col("finish")
    days = entries.groupBy(*keys, DAY).agg(F.count("finish").alias("runs"), F.count_if(finish == 1).alias("wins"),
                                           F.count_if(finish <= 3).alias("top3"))
    before = Window.partitionBy(*keys).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*keys, DAY, *[F.sum(c).over(before).alias(c) for c in ("runs", "wins", "top3")],
                       F.max(F.when(F.col("runs") > 0, F.col(DAY))).over(before).alias("last_day"))


def latest_finishes(entries: DataFrame, key: str) -> DataFrame:
    """For each day on which a horse ran, its `SHOWN` latest finishes up to that day, newest first.

    Runs of one day are taken by runner id, the greatest first.
    """
    newest = Window.partitionBy(key, DAY).orderBy(F.desc("race_code_uma_kol"))
    days = (entries.where("finish is not null").withColumn("place", F.row_number().over(newest)).where(F.col("place") <= SHOWN)
            .groupBy(key, DAY).agg(F.sort_array(F.collect_list(F.struct("place", "finish"))).alias("own")))
    last = Window.partitionBy(key).orderBy(DAY).rowsBetween(1 - SHOWN, 0)
    return days.select(key, F.col(DAY).alias("last_day"),
                       F.slice(F.flatten(F.reverse(F.collect_list("own.finish").over(last))), 1, SHOWN).alias("last5"))


def past_performance(src: Sources) -> DataFrame:
    """Form guide: one row per runner id, run or upcoming, with its horse's record up to the day before the race.

    Results of the day itself or later change nothing.  Counts are 0 and `last5` is empty without an earlier run;
    the same-class counts are also 0 if the race's distance class is unknown.
    """
    horse, entries = "ketto_toroku_bango", entries_with_finish(src)
    same = record_before(entries.where("kyori_kubun is not null"), horse, "kyori_kubun").select(
        horse, "kyori_kubun", DAY, F.col("runs").alias("same_class_runs"), F.col("top3").alias("same_class_top3"))

    def counted(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast("bigint")).alias(name)

    return (entries.join(record_before(entries, horse), [horse, DAY], "left").join(same, [horse, "kyori_kubun", DAY], "left")
            .join(latest_finishes(entries, horse), [horse, "last_day"], "left")
            .select("race_code_uma_kol", horse, *[counted(c) for c in ("runs", "wins", "top3", "same_class_runs", "same_class_top3")],
                    F.date_diff(parse_ymd(DAY), parse_ymd("last_day")).cast("bigint").alias("days_since_last"),
                    F.coalesce("last5", F.array().cast("array<bigint>")).alias("last5")))
