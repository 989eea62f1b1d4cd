"""Cleaning a document corpus for language-model training, stage by stage.

Run it with `run(spark, folder)`; `folder` holds `documents.parquet`, `labels.parquet` and
`benchmark.parquet`.  Every stage reads what the one before it kept, as a stored table.  A NULL
text counts as empty; empty texts are near-copies of each other, so the first of them stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from furlong.llm import decontaminate, prefix_bpe, simhash, suffix_dedup, toxicity
from furlong.llm.batches import quoted, stored, text_bytes

#: Bytes and words from which on a passage that repeats is cut; either will do.
PASSAGE = 250
WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity, learned from the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model, docs.columns).where("score < 0.5").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints chain over at most 2 bits."""
    return simhash.without_near_copies(docs, width=3, radius=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without later copies of passages of `PASSAGE` bytes or `WORDS` words or more; the first copy stays."""
    found = suffix_dedup.remove_repeats(docs, length=PASSAGE, keep_first=True, whole_characters=True, words=WORDS)
    return found.select("doc.*", F.col("kept").cast("string").alias("text")).select(quoted(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, not even a slightly edited one."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The columns of the documents, their byte-level BPE ids, and whether these decode to the text.

    Columns of the documents that are named like the new ones give way to them.
    """
    new = {"token_ids": F.col("ids"), "n_tokens": F.size("ids"), "decodes": F.col("decoded") == text_bytes("doc.text")}
    return prefix_bpe.encode(docs, prefix_bpe.rank_file(), docs.columns).select(
        *quoted([c for c in docs.columns if c.lower() not in new], "doc."), *[c.alias(name) for name, c in new.items()])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the last one's table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
