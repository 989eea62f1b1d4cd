import os

from furlong.plans import marts
from furlong.sources.scan import Sources


def test_latest_runner_table_has_one_row_per_runner(spark, root):
    d = os.path.join(root, "odd")
    if not os.path.isdir(d):
        d = os.path.join(root, "sf0.001")
    src = Sources(spark, d)
    df = marts.mart_runner_latest(src)
    n = df.count()
    assert n == df.select("race_code_uma_kol").distinct().count()
    assert n == src.den2.select("race_code_uma_kol").distinct().count()
    assert len(df.columns) == 333
