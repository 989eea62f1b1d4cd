"""The queries over whole tables, each against a plain version, and the pipeline on a small made-up corpus."""

import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from furlong.llm import prefix_bpe, queries
from furlong.llm.batches import written_order


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(os.path.dirname(root.rstrip("/")) if not os.path.isdir(f"{root}/odd") else root, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_byte_bpe(spark, folder, texts):
    ranks = prefix_bpe.codec(prefix_bpe.rank_file()).vocabulary.ranks
    usual = tiktoken.Encoding("usual", pat_str=prefix_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = queries.q_byte_bpe(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = usual.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == sha256(texts[r.doc_id].encode()).hexdigest()


def test_token_blocks_and_counts(spark, folder, texts):
    tokenizer, start = Tokenizer.from_str(queries.tokenizer_definition()), 0
    blocks = {r.doc_id: r for r in queries.q_token_blocks(spark, folder).collect()}
    counts = {r.doc_id: r.n_tokens for r in queries.q_token_counts(spark, folder).collect()}
    assert set(blocks) == set(counts) == set(texts)
    for doc_id in sorted(texts):
        ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        r = blocks[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) + 1, crc32(np.array([*ids, 1], "<u4").tobytes()))
        assert counts[doc_id] == len(ids)
        start += len(ids) + 1


def test_files_beyond_five_digits_keep_their_order(spark):
    names = [f"file:/x/part-{n:05d}-ab-c000.txt" for n in (0, 9999, 10001, 99999, 100000, 100001, 1000000)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "file string")
    assert [r.file for r in df.orderBy(*written_order()).collect()] == names


def test_held_out_rows_of_toxicity_and_language(spark, folder, texts):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    toxic, found = queries.q_toxicity(spark, folder).collect(), queries.q_language(spark, folder).collect()
    assert {r.doc_id for r in toxic} == {r.doc_id for r in found} == set(texts)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in toxic)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    known = [(r.predicted, labels[r.doc_id]) for r in toxic if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([a == b for a, b in known]) > 0.9
    named = [(r.lang_pred, langs[r.doc_id]) for r in found if r.held_out and langs[r.doc_id] and re.search(r"[^\W\d_]", texts[r.doc_id])]
    assert np.mean([a == b for a, b in named]) > 0.95


def test_licence_phrases(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in queries.q_licences(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        at = [(i, label) for i in range(len(words)) for p, label in phrases.items() if words[i:i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), ",".join(sorted({x for _, x in at})))
        assert (r.first_word, r.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_nearest_vectors_find_nine_in_ten(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    rows = [(i, x) for i, x in rows if x and all(v is not None and np.isfinite(v) for v in x) and any(x)]
    ids, x = np.array([i for i, _ in rows]), np.array([x for _, x in rows], float)
    got, found, wanted = {}, 0, 0
    for r in queries.q_nearest_vectors(spark, folder).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    for i in np.flatnonzero(ids % 20 == 0):
        others = ids != ids[i]
        best = ids[others][np.lexsort((ids[others], -(x[others] @ x[i])))[:20]]
        found, wanted = found + len(got[ids[i]] & set(best.tolist())), wanted + len(best)
    assert found / wanted >= 0.9


def test_pipeline_with_columns_of_any_name(spark, folder, tmp_path):
    import corpus_pipeline
    passage = " ".join(f"Sentence {i} of a passage that two documents share." for i in range(9)) + " "
    letters = " ".join("abcdefghijklmnopqrstuvwxyz" * 2)
    benchmark = "Which river flows through the old town and how long is it from there to the sea in summer?"
    texts = {1: "A clean text about gardens and the weather in the north.", 2: "A clean text about gardens and the weather in the north.",
             3: f"One begins so. {passage}And ends here, with a story about boats.", 4: f"Another one: {passage}It goes on about trains.",
             9: f"First {letters} and then boats.", 10: f"Second {letters} or later trains.", 5: f"Some words before. {benchmark} Some words after it.",
             6: None, 7: "", 8: "Completely different words stand in this last one."}
    rows = [(i, t, 5, "x", "y") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, N_tokens int, `a.b` string, doc string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == ["doc_id", "text", "a.b", "doc", "token_ids", "n_tokens", "decodes"]
    kept = {r.doc_id: r for r in got.collect()}
    assert set(kept) == {1, 3, 4, 6, 8, 9, 10} and all(r.decodes for r in kept.values())
    assert passage.strip() in kept[3].text and passage[:200] not in kept[4].text and kept[4].text.endswith("trains.")
    assert kept[9].text == texts[9] and kept[10].text.split() == "Second or later trains.".split()
