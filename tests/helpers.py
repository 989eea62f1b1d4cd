"""Tiny DataFrames with the declared source schemas; unspecified fields are NULL."""

from pyspark.sql import functions as F

from furlong.sources.schemas import SOURCES


def frame(spark, source: str, rows: list[dict]):
    schema = SOURCES[source]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(data, schema)


def one(df, *cols):
    rows = df.select(*cols).collect()
    assert len(rows) == 1, rows
    return tuple(rows[0])


def col_values(df, c, order="race_code_uma_kol"):
    return [r[0] for r in df.orderBy(order).select(c).collect()]


F = F
