"""Shared plumbing: documents as Arrow blocks of bounded size, and tables cut from their lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from furlong.export.fs import delete_own
from furlong.session import run_folder

#: Text bytes handed to an operator at once; one longer document forms a block of its own.
BLOCK_BYTES = 8 << 20


def text_bytes(name: str = "text") -> Column:
    """A text column as its UTF-8 bytes; NULL counts as the empty text."""
    return F.coalesce(F.col(name).cast("binary"), F.lit("").cast("binary"))


def quoted(columns: Sequence[str], within: str = "") -> list[Column]:
    """Columns by their whole names, which may hold dots; `within` is the struct that they are in."""
    return [F.col(f"{within}`{c}`") for c in columns]


def written_order(file: str = "file") -> list[Column]:
    """Spark's files in the order of the tasks that wrote them, however many digits their numbers have."""
    name = F.element_at(F.split(F.col(file), "/"), -1)
    return [F.regexp_extract(name, "^part-([0-9]+)", 1).try_cast("long"), F.col(file)]


def _blocks(sizes: list[int]) -> Iterator[tuple[int, int]]:
    begin = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > BLOCK_BYTES:
            yield begin, i
            begin, total = i, 0
        total += size
    yield begin, len(sizes)


def map_texts(docs: DataFrame, prepare: Callable[[], Callable[[list[bytes]], list[pa.Array]]],
              fields: str, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Apply a function of whole texts to every row, without a shuffle.

    `prepare` runs once per task and returns the function, which gets a list of texts (UTF-8
    bytes, NULL as empty) and returns one Arrow array per column of `fields`.  The result
    has the carried columns in one struct `doc`, so names never clash, and then `fields`.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), text_bytes().alias("text"))
    schema = T.StructType([rows.schema["doc"], *T.StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = prepare()
        for batch in batches:
            doc, texts = batch.columns
            for lo, hi in _blocks(pc.binary_length(texts).to_pylist()):
                found = apply(texts.slice(lo, hi - lo).to_pylist())
                yield pa.RecordBatch.from_arrays([doc.slice(lo, hi - lo), *found], schema.names)

    return rows.mapInArrow(run, schema)


class Scratch:
    """Tables that one run of an operator writes to the shared work folder and reads back.

    Later reads neither repeat the work nor depend on the executors that did it.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark, self.folder = spark, run_folder(spark, purpose)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table of this run that nothing reads any more."""
        delete_own(self.spark, f"{self.folder}/{name}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """A table written to a work folder of its own and read back."""
    return Scratch(df.sparkSession, purpose).store("table", df)
