import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from furlong.sources.scan import SchemaMismatch, source_scan


def test_scan_keeps_rows_exactly(spark, root):
    d = os.path.join(root, "odd")
    if not os.path.isdir(d):
        d = os.path.join(root, "sf0.001")
    df = source_scan(spark, d, "kol_den2")
    stored = pq.read_table(os.path.join(d, "kol_den2.parquet"))
    assert df.count() == stored.num_rows and df.columns == stored.column_names


def test_drifted_file_fails_the_read(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up card with a retyped column
    pq.write_table(pa.table({"race_code_kol": ["x"], "kaisai_nengappi": [20240107]}), os.path.join(d, "kol_den1.parquet"))
    with pytest.raises(SchemaMismatch):
        source_scan(spark, d, "kol_den1")


def test_one_drifted_file_among_good_ones_fails(spark, root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = source_scan(spark, f"{root}/sf0.001", "kol_sei1")
    good.repartition(3).write.parquet(f"{folder}/kol_sei1.parquet")
    assert source_scan(spark, folder, "kol_sei1").count() == good.count()
    good.drop("tenko_code").limit(5).write.mode("append").parquet(f"{folder}/kol_sei1.parquet")
    with pytest.raises(SchemaMismatch):
        source_scan(spark, folder, "kol_sei1")


@pytest.mark.parametrize("kind", ["INT96", "TIMESTAMP_MICROS"])
def test_one_drifted_file_among_many_fails(spark, root, kind):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = source_scan(spark, f"{root}/sf0.001", "races_uma_odds_jvd_new").limit(200).cache()
    spark.conf.set("spark.sql.parquet.outputTimestampType", kind)
    try:
        good.repartition(60).write.parquet(f"{folder}/races_uma_odds_jvd_new.parquet")
        assert source_scan(spark, folder, "races_uma_odds_jvd_new").count() == good.count()
        good.drop("TanshoOdds").limit(5).coalesce(1).write.mode("append").parquet(f"{folder}/races_uma_odds_jvd_new.parquet")
    finally:
        spark.conf.unset("spark.sql.parquet.outputTimestampType")
    with pytest.raises(SchemaMismatch, match="TanshoOdds"):
        source_scan(spark, folder, "races_uma_odds_jvd_new")
