"""Fill-in-the-middle rewriting, source divergence and exact top-k search, each against a plain version."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from furlong.llm import block_search, fill_middle, source_divergence

LONG = "".join(f"line {i} über\n" for i in range(9000))


def expected_middle(doc_id, text, seed=7):
    """Form, line count, sizes and output, straight from the definition."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(docs):
    texts = ["", None, "\n", "\n\n\n", "no line end", "a\nb", "a\n<M>\nb", "<P", "é\r\nö\n漢字\n<S\n>", LONG, "x\n" * 50, "x\n" * 50]
    rows = list(enumerate(texts)) + [(100 + i, f"one {i}\ntwo\nthree <\n> four") for i in range(60)] + [(None, "a\nb\nc\n")]
    got = fill_middle.fill_in_middle(docs(rows), carry=("doc_id", "doc")).collect()
    assert len(got) == len(rows)
    forms = Counter()
    found = {r.doc.doc_id: r for r in got}
    for doc_id, text in rows:
        r, want = found[doc_id], expected_middle(doc_id, text or "")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output.decode()) == want
        assert r.restored.decode() == (text or "")
        forms[r.form] += 1
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 2
    assert fill_middle.fill_in_middle(docs([])).count() == 0


def test_bytes_are_moved_window_by_window(monkeypatch):
    texts = [t.encode() for t in ("a\nb\nc", "", LONG[:5000], "x\ny\n", LONG[5000:9000])]
    chance = np.array([fill_middle.draws(i, 3) for i in range(len(texts))])
    whole = fill_middle.rewrite(texts, chance, 100, 50)
    monkeypatch.setattr(fill_middle, "WINDOW", 7)
    parts = fill_middle.rewrite(texts, chance, 100, 50)
    assert whole[3] == parts[3]
    assert fill_middle.restore(parts[3], fill_middle.FORMS[parts[1]].tolist()) == texts


def test_markers_and_rate_of_the_caller(docs):
    rows = [(i, f"a{i}\nb\nc\nd") for i in range(200)]
    got = fill_middle.fill_in_middle(docs(rows), rate=30, suffix_first=0, markers=(b"[pre]", b"[suf]", b"[m]")).collect()
    forms = Counter(r.form for r in got)
    assert set(forms) == {"plain", "psm"} and 30 < forms["psm"] < 90
    assert all(r.restored.decode() == rows[r.doc.doc_id][1] for r in got)
    assert all(r.output.startswith(b"[pre]") and b"[suf]" in r.output for r in got if r.form == "psm")


def expected_divergence(rows, least, top):
    docs = [tuple(x or "" for x in r) for r in rows]
    words = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    out = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        held = Counter(w for d in own for w in set(words(d[2])))
        kept = {w for w, n in held.items() if n >= least}
        count = {s: Counter(w for d in own if d[1] == s for w in words(d[2]) if w in kept) for s in {d[1] for d in own}}
        every = sum(count.values(), Counter())
        p = lambda c, w: 1 + 10**9 * (c[w] + 5) // (sum(c.values()) + 5 * len(kept))
        for s, c in count.items():
            pairs = [(-sum(abs(p(c, w) - p(d, w)) for w in kept), o.encode()) for o, d in count.items() if o != s]
            more = [(p(every, w) - p(c, w), w.encode()) for w in kept if c[w] and p(c, w) > p(every, w)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least", [1, 3, 1000])
def test_source_divergence(spark, least):
    pick, words = np.random.default_rng(1), [f"{a}{b}" for a in ("the", "Über", "a", "constitution", "漢字") for b in ("", "s", "al", "ality")]
    rows = [(str(pick.choice(["en", "de"])), f"s{pick.integers(4)}", " ".join(words[i] for i in (pick.integers(0, 20, 9) ** 2 // 20)) + ", 3x_y!")
            for _ in range(80)]
    rows += [(None, None, None), (None, "", "the a-the"), ("en", "silent", ""), ("en", "s1", "word " * 3000), ("xx", "one", "the the"), ("xx", "two", "")]
    docs = spark.createDataFrame([(i, *r, 1, 2) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string, term int, n int")
    got = [tuple(r) for r in source_divergence.divergences(docs, least, top=5, held=50).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_divergence(rows, least, top=5)


def test_source_divergence_of_no_documents(spark):
    assert source_divergence.divergences(spark.createDataFrame([], "doc_id long, lang string, source string, text string")).count() == 0


def expected_products(rows, is_query, k):
    own = [(i, [int(np.floor(64 * v)) for v in x]) for i, x in rows if i is not None and x is not None
           and all(v is not None and np.isfinite(v) for v in x)]
    out = []
    for q, a in own:
        if is_query(q):
            best = sorted((-sum(u * v for u, v in zip(a, b)), i) for i, b in own if i != q)[:k]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_top_products(spark, monkeypatch):
    monkeypatch.setattr(block_search, "QUERIES", 40)
    pick = np.random.default_rng(2)
    rows = [(i, (pick.normal(size=6) * (1 + i % 3)).tolist()) for i in range(600)]
    rows += [(600 + i, [0.5] * 6) for i in range(90)]
    rows += [(700, None), (701, [0.0] * 6), (702, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (703, [float("nan")] * 6), (704, [float("inf")] * 6), (705, []),
             (710, [3.0, -2.0]), (None, [1.0] * 6), (715, [1e6] * 6), (720, [-1e6] * 7)]
    vectors = spark.createDataFrame([(i, x, 1, 2) for i, x in rows], "vec_id long, embedding array<double>, w int, score int")
    got = sorted(tuple(r) for r in block_search.top_products(vectors, "vec_id % 5 = 0", k=7, block=16).collect())
    assert got == expected_products(rows, lambda i: i % 5 == 0, 7)


@pytest.mark.parametrize("rows", [[], [(5, None)], [(5, [])], [(5, [1.0]), (6, [2.0])], [(3, [1.0])]])
def test_top_products_of_few_vectors(spark, rows):
    got = block_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 5 = 0").collect()
    assert [tuple(r) for r in got] == expected_products(rows, lambda i: i % 5 == 0, 20)
