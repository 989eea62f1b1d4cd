"""Operators on texts against plain versions of what they compute, on small made-up tables."""

import os
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from furlong.llm import (decontaminate, language, licences, prefix_bpe, separator_scan, simhash, suffix_dedup,
                         token_files, toxicity)
from furlong.llm.components import connected_components
from furlong.session import run_folder

RANDOM = random.Random(5)


def prose(n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(RANDOM.choice(letters) for _ in range(RANDOM.randint(1, 9))) for _ in range(n))


ODD = [(None, "no id"), (1, None), (2, ""), (3, " \n\t "), (4, "é"), (5, "漢字 🙂, Ünï"), (5, "漢字 🙂, Ünï"), (6, "same id"),
       (6, "other text"), (7, "a" * 5000), (8, prose(3000))]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("group", [1, 2000])
def test_repeats_go_as_in_a_count_of_all_strings(docs, keep_first, group):
    length, part = 40, [prose(30) for _ in range(4)]
    texts = {i: prose(12) + part[i % 4][i:] + prose(9) + part[i % 3] for i in range(20)}
    texts |= {20: texts[3], 21: texts[3], 22: "ab" * 60, 23: None, 24: "short", 25: "é" * 50, 26: ""}
    seen, first = Counter(), {}
    every = {i: (t or "").encode() for i, t in sorted(texts.items())}
    for i, t in every.items():
        for at in range(len(t) - length + 1):
            seen[t[at:at + length]] += 1
            first.setdefault(t[at:at + length], (i, at))
    rows = suffix_dedup.remove_repeats(docs(texts), length, keep_first, group=group).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = every[r.doc.doc_id]
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            s = t[at:at + length]
            if seen[s] > 1 and not (keep_first and first[s] == (r.doc.doc_id, at)):
                gone[at:at + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        assert (bytes(r.kept), r.n_bytes, r.n_removed) == (kept, len(t), sum(gone))
        assert r.n_spans == sum(k for k, _ in groupby(gone))


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_runs_of_words_go_whatever_their_length(docs, keep_first):
    """Texts of one-letter words and of usual ones, against a count of all runs of 12 words."""
    words, part = 12, [" ".join(RANDOM.choices("abcdefgh", k=20)) for _ in range(3)]
    texts = {i: f"{prose(3)} {part[i % 3][2 * (i % 5):]}\n{prose(5)}\t {part[i % 2]}" for i in range(12)}
    texts |= {12: None, 13: "", 14: " x " * 40, 15: "a b c", 16: " "}
    seen, first = Counter(), {}
    runs = {i: [(m[0].start(), m[-1].end()) for m in zip(*[list(re.finditer(r"[^ \t-\r]+", t or ""))[k:] for k in range(words)])]
            for i, t in texts.items()}
    for i, found in runs.items():
        for lo, end in found:
            seen[texts[i][lo:end]] += 1
            first.setdefault(texts[i][lo:end], (i, lo))
    for r in suffix_dedup.remove_repeats(docs(texts), 5000, keep_first, words=words).collect():
        t = texts[r.doc.doc_id] or ""
        gone = {at for lo, end in runs[r.doc.doc_id] if seen[t[lo:end]] > 1 and not (keep_first and first[t[lo:end]] == (r.doc.doc_id, lo))
                for at in range(lo, end)}
        assert bytes(r.kept).decode() == "".join(c for at, c in enumerate(t) if at not in gone)


def test_repeats_leave_whole_characters(docs):
    shared = "é漢" * 30
    found = suffix_dedup.remove_repeats(docs({1: "à" + shared, 2: "ü" + shared + "ö"}), 50, whole_characters=True)
    assert all(bytes(r.kept).decode() is not None for r in found.collect())


def test_odd_rows_pass_every_text_operator(docs, spark):
    table, ranks = docs(ODD), prefix_bpe.rank_file()
    model = language.train(docs({1: "the cat"}, "en"))
    index = decontaminate.Index([(1, prose(20).encode())])
    for found in (suffix_dedup.remove_repeats(table, 40), simhash.near_copies(table), prefix_bpe.encode(table, ranks),
                  toxicity.score(table, toxicity.Model(np.empty(0, np.uint32), np.empty(0), -4.0), table.columns),
                  language.identify(table, model, table.columns), licences.scan_licences(table),
                  decontaminate.find_leaks(table, index, table.columns)):
        assert found.count() == len(ODD)
        assert found.sparkSession is not None


def test_empty_tables(docs, spark):
    none, labels = docs([]), spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert simhash.without_near_copies(none).columns == none.columns
    assert simhash.near_copies(none).count() == 0
    assert toxicity.score(docs({1: "text"}), toxicity.train(none, labels)).first().score < 0.5
    assert language.identify(docs({1: "text"}), language.train(none)).first().lang_pred == "und"
    assert decontaminate.leaked_passages(docs({1: "text"}), benchmark).count() == 0
    assert decontaminate.without_leaks(none, benchmark).count() == 0


def test_fingerprints_and_groups(docs):
    base = prose(400).split()
    texts = {i: " ".join([*base[:i % 7 * 3], "changed", *base[i % 7 * 3:]]) for i in range(10, 30)}
    texts |= {1: None, 2: " ", 3: "One two", 4: "one  TWO", 5: prose(50)}

    def plain(text: str | None) -> int:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        h = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0

    prints = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_copies(docs(texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in texts}
    kept = simhash.without_near_copies(docs(texts))
    assert {r.doc_id for r in kept.collect()} == set(group.values()) and len(kept.columns) == 5


def test_every_near_pair_shares_a_table_and_large_buckets_lose_no_link(spark, monkeypatch):
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for _ in range(500):
            apart = sum(1 << b for b in RANDOM.sample(range(64), radius))
            assert any(not apart & m for m in masks)
    prints = {RANDOM.getrandbits(62) for _ in range(5)}
    prints |= {p ^ (1 << RANDOM.randrange(62)) ^ (1 << RANDOM.randrange(62)) for p in list(prints) * 12}
    df = spark.createDataFrame([(p,) for p in prints], "fp long")

    def groups() -> set[tuple[int, int]]:
        return {tuple(r) for r in connected_components(simhash.near_fingerprints(df)).collect()}

    whole = groups()
    monkeypatch.setattr(simhash, "PAIRWISE", 1)
    assert groups() == whole


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (101, 100)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_prefix_bpe_equals_the_usual_merging(docs):
    ranks = prefix_bpe.rank_file()
    codec = prefix_bpe.codec(ranks)
    usual = tiktoken.Encoding("usual", pat_str=prefix_bpe.SPLIT, mergeable_ranks=codec.vocabulary.ranks, special_tokens={})
    texts = {i: "".join(RANDOM.choice("aab the'sé漢🙂\n  \t12!?Ü") for _ in range(i)) for i in range(150)} | {200: None}
    rows = prefix_bpe.encode(docs(texts), ranks).collect()
    assert {r.doc.doc_id: r.ids for r in rows} == {i: usual.encode_ordinary(t or "") for i, t in texts.items()}
    assert all(bytes(r.decoded).decode() == (texts[r.doc.doc_id] or "") for r in rows)


def test_appends_and_edits_equal_encoding_afresh():
    v = prefix_bpe.codec(prefix_bpe.rank_file()).vocabulary
    for _ in range(150):
        text, new = (bytes(RANDOM.choice(b"abct he\xc3\xa9") for _ in range(RANDOM.randrange(1, n))) for n in (150, 9))
        piece = prefix_bpe.PrefixEncoding(v, text[:40])
        piece.append(text[40:])
        i = RANDOM.randrange(len(text))
        j = RANDOM.randrange(i, len(text))
        piece.replace(i, j, new)
        assert piece.last == prefix_bpe.PrefixEncoding(v, text[:i] + new + text[j:]).last


def test_packed_frames_hold_any_ids():
    ids = [np.array([RANDOM.choice([3, 70, 49_000, 2**32 - 1]) for _ in range(n)], np.uint32) for n in (0, 1, 255, 256, 700)]
    ids += [np.full(600, 9, np.uint32)]
    names = [None, 0, -5, 7, 2**40, 8]
    data = token_files.pack_frame(names, ids) + b"\n" + token_files.pack_frame([1], [ids[0]]) + b"\n"
    (got_names, got), (_, empty) = token_files.unpack_frames(data)
    assert got_names == names and all((a == b).all() for a, b in zip(got, ids, strict=True)) and not len(empty[0])


def test_token_files_round_trip_and_scan(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts = Tokenizer.from_file(path), {i: prose(i * 7, "abcAB,.'sé1\x01!") for i in range(40)} | {50: None, 51: " "}
    with open(path) as f:
        definition = f.read()
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t in sorted(texts.items())]
    folder = run_folder(spark, "test")
    token_files.write_blocks(docs(texts), definition, f"{folder}/blocks", end=1)
    rows = token_files.read_blocks(spark, f"{folder}/blocks").orderBy("file", "place").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [x + [1] for x in expected]
    ordered = docs(texts).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    separator_scan.write_flat(token_files.encode_words(ordered, definition, kind="<u2"), f"{folder}/flat", 49407)
    for block in (64, 1 << 20):
        counts = separator_scan.count_tokens(spark, f"{folder}/flat", 49407, block=block).orderBy("number").collect()
        assert [(r.number, r.n_tokens) for r in counts] == [(i, len(x)) for i, x in enumerate(expected)]


def test_toxic_words_are_learned(docs, spark):
    texts = {i: prose(20) + (" vilest words " if i % 4 == 0 else " ") + prose(20) for i in range(400)}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None)], "doc_id long, toxic int")
    scores = {r.doc.doc_id: r.score for r in toxicity.score(docs(texts), toxicity.train(docs(texts), labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))


def test_languages_are_told_apart(docs):
    train = docs({i: prose(30, "abcde") for i in range(30)}, "xa").union(docs({i + 50: prose(30, "uvwxy") for i in range(30)}, "xb"))
    found = language.identify(docs({1: prose(5, "abcde"), 2: prose(5, "UVWXY"), 3: "12 !", 4: None}), language.train(train))
    assert {r.doc.doc_id: r.lang_pred for r in found.collect()} == {1: "xa", 2: "xb", 3: "und", 4: "und"}


def test_licence_phrases_and_notices(docs):
    notice = " ".join(licences.TEMPLATES["bsd"].split())
    texts = {1: "Is UNDER the-MIT license; cc by cc by nc. under the mit license", 2: f"{prose(9)} {notice.upper()} {prose(5)}",
             3: "under the mit licence", 4: None, 5: "Apache License, Version 2.0"}
    rows = {r.doc.doc_id: r for r in licences.scan_licences(docs(texts)).collect()}
    assert [(p.word, p.label) for p in rows[1].phrases] == [(1, "mit"), (7, "cc-by-nc"), (10, "mit")]
    assert [t.label for t in rows[2].templates] == ["bsd"] and not rows[2].phrases
    assert not rows[3].phrases and not rows[3].templates and rows[4].n_words == 0
    assert [p.label for p in rows[5].phrases] == ["apache-2"]
    assert rows[1].n_words == len(re.findall("[a-z]+", texts[1].lower()))


def test_leaks_are_found_up_to_the_edit_budget(docs, spark):
    items = {i: prose(25 + 10 * i) for i in range(6)}

    def edited(text: str, edits: int) -> str:
        letters = list(text)
        for at in RANDOM.sample(range(len(letters)), edits):
            letters[at] = RANDOM.choice(["", "z", letters[at] + "y"])
        return "".join(letters)

    texts = {i: f"{prose(40)} {edited(t, len(t) // 40)} {prose(40)}" for i, t in items.items()}
    texts |= {10: prose(500), 11: None, 12: items[2].upper().replace(" ", "\n")}
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, "tiny")], "item_id long, text string")
    found = decontaminate.leaked_passages(docs(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in items} | {(12, 2)}
    assert {r.doc_id for r in decontaminate.without_leaks(docs(texts), benchmark).collect()} == {10, 11}


def test_leaks_in_capitals_of_any_script():
    items = {1: "À l’été, où l’élève très zélé a-t-il préféré être mêlé à la fête dépêchée près de la forêt brûlée ?",
             2: "Где находится самая высокая гора и какой город лежит у её подножия?",
             3: "Wie heißt die größte Straße, und wer fährt außer Fußgängern täglich über sie?"}
    index = decontaminate.Index([(i, t.encode()) for i, t in items.items()])
    for i, text in items.items():
        before, copy = "İÉß ", text.upper().replace(" ", "\u00a0")
        assert index.leaks(f"{before}{copy} ẞÉ".encode()) == [(i, len(before.encode()), len((before + copy).encode()), 0)]


def test_leaks_of_any_79_bytes_of_an_item():
    item = prose(80)
    index = decontaminate.Index([(1, item.encode())])
    for at in range(len(item) - 78):
        (found, first, last, edits), = index.leaks(f"{prose(20)} {item[at:at + 79]} {prose(20)}".encode())
        assert (found, edits) == (1, 0) and last - first == 64


def test_short_items_are_found_word_for_word():
    items = {1: "Who wrote it?", 2: "two  plus two", 3: "首都はどこ", 4: "été", 5: "a", 6: " ", 7: "who wrote it?"}
    index = decontaminate.Index([(i, t.encode()) for i, t in items.items()])
    texts = {"«WHO\n  wrote it?»": [1, 7], "Who wrote its": [], "xtwo plus two": [], "is two plus two\u00a0four": [2], "日本の首都はどこですか": [3],
             "L’ÉTÉ.": [4], "étés répété": [], "it is a": [5], "": [], "b" * decontaminate.CHUNK + " two plus two": [2]}
    for text, found in texts.items():
        leaks = index.leaks(text.encode())
        assert [i for i, *_ in leaks] == found, text[-30:]
        for item, first, last, _ in leaks:
            assert " ".join(text.encode()[first:last].decode().lower().split()) == " ".join(items[item].lower().split())


def test_flat_files_name_their_documents_however_the_table_is_read_again(spark, tmp_path):
    rows = [(i if i else None, bytes(2 * (i % 97))) for i in range(3000)]
    table = f"{tmp_path}/encoded"
    for n in (1700, 300, 1000):
        spark.createDataFrame(rows[:n], "doc_id long, ids binary").coalesce(1).write.mode("append").parquet(table)
        rows = rows[n:]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
        path, names = separator_scan.write_named(spark.read.parquet(table), f"{run_folder(spark, 'test')}/named", 49407)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1g")
        found = names.join(separator_scan.count_tokens(spark, path, 49407), "number").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(found) == 3000 and all(r.n_tokens == (r.doc_id or 0) % 97 for r in found)


def test_short_licence_notices_and_own_templates(docs):
    scan = licences.scanner((*licences.TEMPLATES.items(), *licences.BODIES), licences.NOTICES).scan
    for text, labels in {"This work is licensed under the GNU General Public License, version 3": {"gpl"},
                         "Released under the terms of the GNU Lesser General Public License.": {"lgpl"},
                         "This work is licensed under a Creative Commons Attribution 4.0 International License": {"cc-by"},
                         "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa"},
                         "He spoke about the general public": set()}.items():
        assert set(scan(text.encode())[2]) == labels
    own = licences.scan_licences(docs({1: "Only cats may read this text"}), templates=[("cats", "only cats may read this")])
    assert [t.label for t in own.first().templates] == ["cats"]
