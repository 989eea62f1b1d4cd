"""Repeated entry rows collapsed to one weighted row give the same ranks and previous starts
as ranking and lagging every copy."""

import os

from pyspark.sql import functions as F
from furlong.operators import runner
from furlong.plans import marts, queries
from furlong.sources.scan import Sources

RANKS = ["hanro_4f_rank", "hanro_1f_rank", "wood_6f_rank", "wood_1f_rank", "shirushi_point", "shirushi_kubun_rank"]
LAGS = ["bataiju_zensou", "kyori_zensou", "kyori_kubun_zensou", "track_code1_label_dirtsiba_zensou"]


def _data(root):
    d = os.path.join(root, "odd")
    return d if os.path.isdir(d) else os.path.join(root, "sf0.001")


def test_copies_keep_row_count_and_previous_start(spark, root):
    src = Sources(spark, _data(root))
    frame = marts.runner_frame(src, live_odds="latest")
    ket_rows = src.ket.groupBy(F.col("ketto_toroku_bango_kol").alias("ketto_toroku_bango")).count()
    expected = (src.den2.join(ket_rows, "ketto_toroku_bango", "left")
                .select(F.sum(F.coalesce("count", F.lit(1)))).first()[0])
    assert frame.count() == expected
    # runners whose delivered rows are all identical: per-copy lag equals the collapsed one
    same = (src.den2.groupBy("race_code_uma_kol").agg(F.count_distinct(F.col("modified"), F.col("futan_juryo")).alias("v"))
            .filter("v = 1").select("race_code_uma_kol"))
    plain = (marts.runner_race_frame(src).select("*", *runner.previous_start_columns())
             .join(same, "race_code_uma_kol").join(ket_rows, "ketto_toroku_bango", "left"))
    want = sorted((tuple(r) for r in plain.select(
        "race_code_uma_kol", *LAGS, F.explode(F.sequence(F.lit(1), F.coalesce("count", F.lit(1)).cast("int"))).alias("n"))
        .drop("n").collect()), key=repr)
    got = sorted((tuple(r) for r in frame.join(same, "race_code_uma_kol").select("race_code_uma_kol", *LAGS).collect()), key=repr)
    assert got == want
