"""Token counts of documents in flat token files, which hold nothing but ids.

An end-of-document id follows each document.  The files are cut to blocks that tasks read on their
own; each block is searched for separators in one vectorised comparison.  A document may begin in
one block and end in another: a running maximum over the blocks gives the last separator before
each, and a running sum the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from furlong.llm.batches import stored, written_order

#: Bytes of a block.
BLOCK_BYTES = 8 << 20


def write_flat(encoded: DataFrame, path: str, end: int, kind: str = "<u2") -> None:
    """Write rows of `ids` (binary, without end id), in their order, to flat files in a new folder.

    Spark's text writer puts the separator after each row, so that the files hold ids alone.
    """
    (encoded.select(F.col("ids").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", np.array([end], kind).tobytes().decode("latin-1")).text(path))


def write_named(encoded: DataFrame, path: str, end: int, kind: str = "<u2") -> tuple[str, DataFrame]:
    """Write rows of `doc_id` and `ids` to flat files in a new folder, and in the same pass which document is where.

    Returns the folder of the flat files and a table of doc_id and `number`, which is that of `count_tokens`.
    Every task writes its ids and its names from the same rows, so nothing depends on how a table is read again.
    """
    separator = np.array([end], kind).tobytes().decode("latin-1")
    both = F.array(F.struct(F.lit(0).alias("names"), F.col("ids").cast("string").alias("value")),
                   F.struct(F.lit(1).alias("names"), F.concat_ws(" ", "row", F.col("doc_id").cast("string")).alias("value")))
    (encoded.select(F.monotonically_increasing_id().alias("row"), "doc_id", "ids").select("row", F.inline(both))
     .sortWithinPartitions("names", "row").select("names", "value")
     .write.partitionBy("names").option("encoding", "ISO-8859-1").option("lineSep", separator).text(path))
    lines = encoded.sparkSession.read.schema("value string").option("encoding", "ISO-8859-1").option("lineSep", separator)
    word, row = F.split("value", " "), F.col("row")
    rows = (lines.text(f"{path}/names=1").select(F.get(word, F.lit(0)).cast("long").alias("row"), F.get(word, F.lit(1)).cast("long").alias("doc_id"))
            .select("doc_id", F.shiftright(row, 33).alias("part"), row.bitwiseAND((1 << 33) - 1).alias("row")))
    counts = rows.groupBy("part").agg(F.count("*").alias("n"))
    before = counts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    return f"{path}/names=0", rows.join(before, "part").select("doc_id", (F.col("before") + F.col("row")).alias("number"))


def separators(spark: SparkSession, path: str, end: int, kind: str = "<u2", block: int = BLOCK_BYTES) -> DataFrame:
    """File, block and position (in ids, from the file's start) of every end id."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), "length")
    blocks = files.select("file", "length", F.explode(F.sequence(F.lit(0), F.expr(f"(length - 1) div {block}"))).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, length, number in zip(*(c.to_pylist() for c in b.columns)):
                system, local = fs.FileSystem.from_uri(name)
                with system.open_input_file(local) as f:
                    ids = np.frombuffer(f.read_at(min(block, length - number * block), number * block), kind)
                at = np.flatnonzero(ids == end) + number * (block // np.dtype(kind).itemsize)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array([number] * len(at), pa.int64()),
                                                  pa.array(at, pa.int64())], ["file", "block", "at"])

    return blocks.repartition("file", "block").mapInArrow(search, "file string, block long, at long")


def count_tokens(spark: SparkSession, path: str, end: int, kind: str = "<u2", block: int = BLOCK_BYTES) -> DataFrame:
    """Documents of flat token files in order: `number` from 0, n_tokens (without end id) and start.

    Documents end with an end id and don't span files; `start` counts all ids before a document in
    its file.  Files are taken in the order of the tasks that wrote them.
    """
    found = stored(separators(spark, path, end, kind, block), "token-counts")
    blocks = found.groupBy("file", "block").agg(F.count("*").alias("n"), F.max("at").alias("last"))
    order = W.orderBy(*written_order(), "block")
    before = blocks.select(
        "file", "block", F.coalesce(F.sum("n").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)),
                   F.lit(-1)).alias("before"))
    own = W.partitionBy("file", "block").orderBy("at")
    return (found.join(before, ["file", "block"])
            .select((F.col("documents") + F.row_number().over(own) - 1).alias("number"),
                    (F.coalesce(F.lag("at").over(own), "before") + 1).alias("start"), "at")
            .select("number", (F.col("at") - F.col("start")).alias("n_tokens"), "start"))
