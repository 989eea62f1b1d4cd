"""Properties: parsing agrees with a plain Python reading; counts add up; results do not
depend on the number of shuffle partitions."""

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furlong.functions.columns import parse_double, parse_int
from furlong.plans import marts, queries
from furlong.sources.scan import Sources

INT_RE = re.compile(r"^ *[+-]?[0-9]+ *$")
DEC_RE = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$")


def py_int(s):
    if s is None or not INT_RE.match(s):
        return None
    v = int(s.strip())
    return v if -2**63 <= v < 2**63 else None


def py_double(s):
    if s is None or not DEC_RE.match(s):
        return None
    return float(s.strip())


texts = st.one_of(st.none(), st.text(alphabet=" +-.0123456789d１", max_size=8),
                  st.integers(-10**20, 10**20).map(str))


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r[0], r[1]) for r in df.select(parse_int("s"), parse_double("s")).collect()]
    assert got == [(py_int(v), py_double(v)) for v in values]


def test_race_mart_independent_of_partitioning(spark, root):
    d = os.path.join(root, "sf0.001")
    cols = [c for c in queries.q_mart_race(spark, d).columns if c not in ("created", "modified")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append(sorted(map(repr, queries.q_mart_race(spark, d).select(*cols).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert out[0] == out[1]


def test_workout_rows_are_the_dated_slots(spark, root):
    src = Sources(spark, os.path.join(root, "sf0.001"))
    dated = sum(src.den2.filter(F.col(f"chokyo{k}_nengappi").isNotNull() & (F.col(f"chokyo{k}_nengappi") != "")).count()
                for k in (1, 2, 3))
    assert marts.mart_workout(src.den2).count() == dated
