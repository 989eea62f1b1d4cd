"""Audit of the raw tables before a rebuild: repeated rows, conflicting keys, and rows without a partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.columns import race_prefix
from furlong.session import run_folder
from furlong.sources.scan import Sources, dealt

RUNNER, RACE, HORSE = "race_code_uma_kol", "race_code_kol", "ketto_toroku_bango"
#: The partner that rows of each table need: an id of the row, and where it must occur.
NEEDS = {
    "kol_den1": ("entry of the race", "kol_den2", RACE),
    "kol_den2": ("race card", "kol_den1", RACE),
    "kol_sei1": ("race card", "kol_den1", RACE),
    "kol_sei2": ("entry of the runner", "kol_den2", RUNNER),
    "kol_ket": ("entry of the horse", "kol_den2", HORSE),
    "kol_com1": ("entry of the runner", "kol_den2", RUNNER),
    "races_uma_odds_kol": ("entry of the runner", "kol_den2", RUNNER),
    "races_uma_odds_jvd_new": ("entry of the runner", "kol_den2", RUNNER),
}


def keys_of(table: DataFrame, size: int = 0) -> DataFrame:
    """Per key (the first column): its stored rows and its different rows.

    Rows are compared by 128 bits of hashes over all columns and over which of them are NULL.  Copies are counted
    before the shuffle, so a large group of them stays spread.  The different rows are `dealt` by the table's `size`.
    """
    columns = [F.col(c) for c in table.columns]
    whole = [*columns, *[c.isNull() for c in columns]]
    rows = table.select(columns[0].alias("key"), F.xxhash64(*whole).alias("a"), F.xxhash64(F.lit(1), *whole).alias("b"))
    return (dealt(rows.groupBy("key", "a", "b").agg(F.count("*").alias("n")), size, "key").groupBy("key")
            .agg(F.sum("n").alias("rows"), F.count("*").alias("kinds")))


def audited_keys(src: Sources) -> dict[str, DataFrame]:
    """For each of the eight tables, every key with its numbers of rows and of different rows, and whether it is an orphan."""
    entries = src.den2
    known = {("kol_den1", RACE): src.den1.select(RACE), ("kol_den2", RUNNER): entries.select(RUNNER), ("kol_den2", HORSE): entries.select(HORSE),
             ("kol_den2", RACE): entries.select(race_prefix(RUNNER).alias(RACE))}
    found = {}
    for name, (_, other, by) in NEEDS.items():
        partners = known[other, by].distinct().select(F.col(by).alias("partner"))
        link = race_prefix("key") if (name, by) == ("kol_den2", RACE) else F.col("key")
        rows = keys_of(src.table(name), src.size(name)).withColumn("link", link)
        found[name] = rows.join(partners, F.col("link") == F.col("partner"), "left").select(
            "key", "rows", "kinds", F.col("partner").isNull().alias("orphan"))
    return found


def findings(keys: DataFrame) -> DataFrame:
    """table_name, key and reason for every stored row that is an orphan or whose key has different rows."""
    needs = F.create_map(*[F.lit(x) for name, (what, *_) in NEEDS.items() for x in (name, f"no {what}")])
    reasons = F.array_compact(F.array(F.when(F.col("orphan"), needs[F.col("table_name")]), F.when(F.col("kinds") > 1, F.lit("different rows for one key"))))
    return (keys.select("table_name", "key", "rows", F.explode(reasons).alias("reason"))
            .select("table_name", "key", "reason", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")).alias("row")).drop("row"))


def source_audit(src: Sources, folder: str | None = None) -> DataFrame:
    """Counts of rows, keys, copies, conflicting keys and orphans for each raw table.

    The findings behind the last two are written to `folder`/findings; without one, to a run's own folder.
    Nothing is removed from the sources.  The tables are audited one after the other: in a union, a task would
    hold its share of all eight at once.
    """
    folder = folder or run_folder(src.spark, "source-audit")
    for name, found in audited_keys(src).items():
        found.write.parquet(f"{folder}/keys/table_name={name}")
    keys = src.spark.read.parquet(f"{folder}/keys")
    findings(keys).write.parquet(f"{folder}/findings")
    counts = keys.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"), F.count("*").alias("key_count"), F.sum(F.col("rows") - F.col("kinds")).alias("copy_count"),
        F.count_if(F.col("kinds") > 1).alias("conflict_count"), F.sum(F.when(F.col("orphan"), F.col("rows")).otherwise(0)).alias("orphan_count"))
    names = src.spark.createDataFrame([(n,) for n in NEEDS], "table_name string")
    return names.join(counts, "table_name", "left").na.fill(0)
