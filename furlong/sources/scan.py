"""Reading raw sources with their declared schemas."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from furlong.sources.schemas import SOURCES


# Footers that the driver reads at once; tables with more files have theirs read by tasks.
FOOTERS_AT_ONCE = 16

# File systems on which tasks can read footers themselves.
READABLE = ("", "file", "hdfs", "s3", "gs")

# Odds tables shared by every environment.
ODDS_TABLES = ("races_uma_odds_kol", "races_uma_odds_jvd_new")


class SchemaMismatch(ValueError):
    """A stored source does not carry the declared columns and types."""


def source_path(root: str, name: str) -> str:
    """Location of one source table under a data root (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def footer_columns(file: str) -> list[tuple[str, str]]:
    """Names and Spark types of a Parquet file's columns, from its footer alone."""
    system, path = fs.FileSystem.from_uri(file)
    with system.open_input_file(path) as f:
        stored = pq.ParquetFile(f)
        kinds = [from_arrow_type(field.type).simpleString() for field in stored.schema_arrow]
        # Old timestamps are stored in 96 bits, without a mark that they are instants.
        old = [len(stored.schema) == len(kinds) and stored.schema.column(i).physical_type == "INT96" for i in range(len(kinds))]
        return [(field.name, "timestamp" if is_old else kind) for field, kind, is_old in zip(stored.schema_arrow, kinds, old)]


def drifted_columns(spark: SparkSession, files: list[str], want: list[tuple[str, str]]) -> list[tuple[str, str]] | None:
    """The columns of a file that does not have the wanted ones; None if all have them."""
    if len(files) > FOOTERS_AT_ONCE and all(urlparse(f).scheme in READABLE for f in files):
        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file in batch.column(0).to_pylist():
                    got = footer_columns(file)
                    if got != want:
                        yield pa.RecordBatch.from_arrays([pa.array([[list(c) for c in got]])], ["columns"])

        tasks = min(len(files), 8 * spark.sparkContext.defaultParallelism)
        found = (spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
                 .mapInArrow(check, "columns array<array<string>>").first())
        return found and [tuple(c) for c in found[0]]

    def columns(file: str) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(file).schema.fields]

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return next((got for got in pool.map(columns, files) if got != want), None)


def source_scan(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read source `name` under `root` with its declared schema.

    The schema of every stored file is checked against the declaration first (names, order
    and types; only Parquet footers are read, those of large tables by tasks), so a drifted file
    among good ones fails the job instead of being filled up with NULL.  Rows are returned as stored.
    """
    if name not in SOURCES:
        raise KeyError(f"unknown source {name!r}")
    declared = SOURCES[name]
    path = source_path(root, name)
    if validate:
        want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
        got = drifted_columns(spark, spark.read.schema(declared).parquet(path).inputFiles(), want)
        if got is not None:
            missing = [w for w in want if w not in got]
            extra = [g for g in got if g not in want]
            raise SchemaMismatch(
                f"{name}: stored schema differs from the declared one; "
                f"missing or retyped {missing[:5]}, unexpected {extra[:5]}")
    return spark.read.schema(declared).parquet(path)


def growing(table: DataFrame) -> DataFrame:
    """The rows of a table that grows with the deliveries, for joins.

    Spark judges a stored table by its compressed files, and by few of its columns still less.  It would take
    millions of rows for a small table and gather them in its driver to send them to all tasks.  This hint
    makes it sort and merge instead.
    """
    return table.hint("merge")


#: Rows of a few columns that one task sorts at a time.
ROWS_PER_TASK = 250_000


def dealt(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Narrow rows brought together by `keys` for a join or window, at most about `ROWS_PER_TASK` of `size` rows to a task.

    Spark merges the partitions of an exchange by their compressed size, in which millions of short codes look
    small, and one task then sorts them all.  It keeps a number that is asked for.  This is the session's number
    of partitions at least, so that aggregated rows meet these where they are.  Few rows are left to Spark.
    """
    if size <= ROWS_PER_TASK:
        return rows
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, math.ceil(size / ROWS_PER_TASK)), *keys)


@dataclass
class Sources:
    """The racing sources of one data root, read with declared schemas.

    The card, entry, result, pedigree and comment feeds live under `root`, which differs
    per environment (production, staging); both odds tables are shared by all
    environments and may live under their own `odds_root`.

    Each table is validated and listed once per instance; later uses share the same
    DataFrame, so a large table's files are not listed again for every operator.
    """

    spark: SparkSession
    root: str
    validate: bool = True
    odds_root: str | None = None
    _frames: dict = field(default_factory=dict, repr=False)
    _sizes: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """A source by its name."""
        return self._get(name)

    def size(self, name: str) -> int:
        """Stored rows of a source, from the footers of its files; counted once."""
        if name not in self._sizes:
            self._sizes[name] = self._get(name).count()
        return self._sizes[name]

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            root = self.odds_root if (self.odds_root and name in ODDS_TABLES) else self.root
            self._frames[name] = growing(source_scan(self.spark, root, name, self.validate))
        return self._frames[name]

    @property
    def den1(self) -> DataFrame:
        return self._get("kol_den1")

    @property
    def den2(self) -> DataFrame:
        return self._get("kol_den2")

    @property
    def sei1(self) -> DataFrame:
        return self._get("kol_sei1")

    @property
    def sei2(self) -> DataFrame:
        return self._get("kol_sei2")

    @property
    def ket(self) -> DataFrame:
        return self._get("kol_ket")

    @property
    def com1(self) -> DataFrame:
        return self._get("kol_com1")

    @property
    def odds_forecast(self) -> DataFrame:
        return self._get("races_uma_odds_kol")

    @property
    def odds_live(self) -> DataFrame:
        return self._get("races_uma_odds_jvd_new")

    @property
    def job_log(self) -> DataFrame:
        return self._get("source_job_log")
