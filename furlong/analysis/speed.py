"""Speed figures: finish times made comparable across courses and days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.columns import parse_int, race_prefix
from furlong.operators import runner
from furlong.sources.scan import Sources


def timed_races(src: Sources) -> DataFrame:
    """Races with a distance and a turf or dirt track: `metres`, `course` and `track` (its day, venue and surface).

    Both keys are structs, in which an unknown part equals another unknown one.
    """
    result = src.sei1.select("race_code_kol", "track_code1_dirtsiba", "track_code3_inout")
    return (src.den1.withColumn("metres", parse_int("kyori")).join(result, "race_code_kol")
            .where("metres > 0 and track_code1_dirtsiba in ('0', '1')")
            .select("race_code_kol", "metres",
                    F.struct("keibajo_code", "heichi_shogai_kubun", "metres", "track_code1_dirtsiba", "track_code3_inout").alias("course"),
                    F.struct("kaisai_nengappi", "keibajo_code", "track_code1_dirtsiba").alias("track")))


def medians(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Exact median of `value` per `key`; rows may stand for `runs` equal ones.

    Times are told in tenths of a second, so a group has few different values however many runs it holds.
    """
    counted = rows.groupBy(key, value.alias("value")).agg(F.sum("runs").alias("runs"))
    return counted.groupBy(key).agg(F.percentile("value", F.lit(0.5), F.col("runs")).alias(name))


def speed_figures(src: Sources) -> DataFrame:
    """One row per timed run: seconds, the course's usual time and the speed figure.

    A run's lag is how much longer than usual it took per 1,000 m.  The figure is 100 plus the median lag of the
    day's runs on the same track, less the run's own: 101 is one second per 1,000 m faster than course and day
    let expect.  Runs without a finish or a readable time, and races without distance or surface, have none.
    """
    runs = (src.sei2.where(runner.finisher_filter()).select("race_code_uma_kol", race_prefix("race_code_uma_kol").alias("race_code_kol"),
                                                            runner.finish_time_columns()[1])
            .where("soha_time_float is not null").join(timed_races(src), "race_code_kol"))
    # Equal times on one course and day are counted once for both medians.
    times = runs.groupBy("course", "track", "metres", "soha_time_float").agg(F.count("*").alias("runs"))
    par = medians(times, "course", F.col("soha_time_float"), "par_time")
    lag = (F.col("soha_time_float") - F.col("par_time")) * 1000 / F.col("metres")
    day = medians(times.join(par, "course"), "track", lag, "day_lag")
    return (runs.join(par, "course").join(day, "track")
            .select("race_code_uma_kol", "soha_time_float", "par_time", (100 + F.col("day_lag") - lag).alias("speed_figure")))
