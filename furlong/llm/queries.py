"""The operators of this package applied to the tables of a data folder.

Each function takes the session and a folder with `documents.parquet` and the other tables,
and returns one row per document (or per query vector) with digests of the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from furlong.llm import (block_search, decontaminate, fill_middle, language, licences, multi_index, prefix_bpe, separator_scan,
                         simhash, source_divergence, suffix_dedup, token_files, toxicity)
from furlong.llm.batches import stored, written_order
from furlong.session import run_folder

#: The tokenizer of the token files, in the folder that TOKENIZER_DIR names.
WORDS = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(buckets: int) -> Column:
    """A document's bucket for held-out checks: the CRC-32 of its id as text, modulo `buckets`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def q_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(fold(5) != 0))
    return toxicity.score(docs, model).select("doc.doc_id", "score").select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def q_simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document (3-word shingles, 2 bits)."""
    return simhash.near_copies(table(spark, data_dir, "documents"), width=3, radius=2)


def q_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    found = suffix_dedup.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), length=400)
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def q_leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item, the place and the edits."""
    return decontaminate.leaked_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def q_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE, and decoded again."""
    return prefix_bpe.encode(table(spark, data_dir, "documents"), prefix_bpe.rank_file()).select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORDS), encoding="utf-8") as f:
        return f.read()


def q_token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids as read back from block files written in the order of doc_id."""
    path = f"{run_folder(spark, 'token-blocks')}/files"
    token_files.write_blocks(table(spark, data_dir, "documents"), tokenizer_definition(), path, end=1)
    docs = stored(token_files.read_blocks(spark, path).select(
        "file", "place", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-blocks")
    files = docs.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = files.select("file", (F.sum("n").over(W.orderBy(*written_order())) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(W.partitionBy("file").orderBy("place"))
    return docs.join(before, "file").select(
        "doc_id", (F.col("before") + within - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def q_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, by searching flat token files for end-of-document ids."""
    end, docs = 49407, table(spark, data_dir, "documents")
    path = f"{run_folder(spark, 'flat-tokens')}/files"
    encoded = token_files.encode_words(docs, tokenizer_definition(), kind="<u2")
    flat, names = separator_scan.write_named(encoded, path, end)
    return names.join(separator_scan.count_tokens(spark, flat, end), "number").select("doc_id", "number", "n_tokens", "start")


def q_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = table(spark, data_dir, "documents")
    model = language.train(docs.where(fold(4) != 2))
    return language.identify(docs, model).select("doc.doc_id", "lang_pred", "score").select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def q_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    words, base = F.col("phrases.word"), F.array_sort(F.array_distinct("phrases.label"))
    every = F.array_sort(F.array_union("phrases.label", "templates.label"))
    return licences.scan_licences(table(spark, data_dir, "documents")).select(
        "doc.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), F.concat_ws(",", base).alias("base_labels"),
        F.concat_ws(",", every).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("templates.share"), F.lit(0.0))).alias("score"))


def q_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return multi_index.nearest(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def q_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, in whole 64ths."""
    return block_search.top_products(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def q_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each of them."""
    return source_divergence.divergences(table(spark, data_dir, "documents"), least=30, top=50).select(
        "lang", "source", "part", "item", "value", "rank")


def q_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its lines in fill-in-the-middle order, and the text rebuilt from that."""
    return fill_middle.fill_in_middle(table(spark, data_dir, "documents")).select(
        "doc.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
