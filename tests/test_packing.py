"""Packed texts come back unchanged, and the latest deliveries are found with one exchange."""

import datetime as dt

from furlong.plans import marts
from furlong.sources.scan import Sources
from tests.helpers import frame


def test_latest_delivery_of_each_runner_with_one_exchange(spark):
    first, second = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc)
    rows = frame(spark, "kol_den2", [
        {"race_code_uma_kol": "202401060101010101", "modified": first, "bamei": "ン"},
        {"race_code_uma_kol": "202401060101010101", "modified": second, "bamei": "ア"},
        {"race_code_uma_kol": "202401060101010101", "modified": second, "bamei": "ア"},
        {"race_code_uma_kol": "202401060101010102", "bamei": "イ"},
        {"bamei": "ウ"}])
    latest = marts.latest_deliveries(rows)
    assert latest.columns == rows.columns
    assert sorted((r.race_code_uma_kol[-2:], r.bamei) for r in latest.collect()) == [("01", "ア"), ("02", "イ")]
    assert latest._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1


def test_runner_table_reads_the_latest_deliveries_as_stored(spark, tmp_path):
    rows = frame(spark, "kol_den2", [{"race_code_uma_kol": "202401060101010101", "bamei": "ア"}] * 2)
    src = Sources(spark, str(tmp_path), _frames={"kol_den2": rows, "kol_ket": frame(spark, "kol_ket", [])})
    latest = marts.with_latest_deliveries(src).den2
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "Exchange" not in plan
    assert latest.schema.fieldNames() == rows.schema.fieldNames() and [r.bamei for r in latest.collect()] == ["ア"]
