"""Secret ledger, ranked search and whitened embeddings on small made-up rows, against plain calculations."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermesh.llm import ranked_search, secret_ledger, whitening
from ordermesh.llm.secret_ledger import Rule, scan_versions
from ordermesh.llm.words import words_of
from ordermesh.sources.store import TableStore

#: Made-up credentials.
KEY, NUMBER = "AKIA" + "Q7" * 8, "0a1b" * 7


def test_only_unseen_blobs_and_rules_are_scanned_and_findings_reach_every_path(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/ledger")
    schema = "path string, blob int, findings string, text string"
    first = spark.createDataFrame([("a", 1, "x", f"é😀 token = '{NUMBER}'"), ("b", 2, None, f"é😀 token = '{NUMBER}'"), ("c", 3, None, None), ("d", 4, None, ""), (None, 5, None, "no")], schema)
    spans = lambda found: {(r.row.path, r.row.blob): [tuple(f) for f in r.findings] for r in found.collect()}
    both = [("assign", 3, 3 + 9 + 28), ("hex", 12, 40)]
    assert spans(scan_versions(first, store)) == {("a", 1): both, ("b", 2): both, ("c", 3): [], ("d", 4): [], (None, 5): []}
    scans = lambda: sorted((len(r.rules), len(r.found)) for r in store.read(secret_ledger.LEDGER).collect())
    every = len(secret_ledger.RULES)
    assert scans() == [(every, 0), (every, 0), (every, 2)]
    # A copy at a new path scans nothing, a new text only itself.
    second = first.limit(1).union(spark.createDataFrame([("e", 6, None, f"{KEY} {KEY}")], schema))
    assert spans(scan_versions(second, store)) == {("a", 1): both, ("e", 6): [("access", 0, 20), ("access", 21, 41)]}
    assert len(scans()) == 4
    # A new version of one rule scans known blobs with that rule alone.
    rules = (Rule("hex", "[0-9a-f]{28,}", version=2), *(r for r in secret_ledger.RULES if r.kind != "hex"))
    assert spans(scan_versions(second, store, rules=rules)) == {("a", 1): sorted(both, key=lambda s: s[1]), ("e", 6): [("access", 0, 20), ("access", 21, 41)]}
    assert scans()[:2] == [(1, 0), (1, 1)] and len(scans()) == 6
    assert scan_versions(first.limit(0), TableStore(spark, f"{scratch_dir}/none")).count() == 0


def test_matches_that_fail_are_passed_over_without_a_second_try(spark, scratch_dir):
    pattern = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    pick = random.Random(3)
    parts = ["token=", "Secret: ", '"password" : "', "api_key=", KEY, NUMBER, "é", "😀", " ", "\n", "abc", ":", "'"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 20))) for _ in range(500)] + [f"token={NUMBER} " * 3000]
    found = scan_versions(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), TableStore(spark, f"{scratch_dir}/ledger"))
    for row in found.collect():
        text = texts[row.row.id]
        assert [(f.start, f.end) for f in row.findings if f.kind == "assign"] == [m.span() for m in pattern.finditer(text) if len(m[1]) >= 6]
        assert [(f.start, f.end) for f in row.findings if f.kind == "hex"] == [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def plain_ranks(docs, items, top):
    """Scores of every document for every item, term by term."""
    counts = [(i, Counter(words_of(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            norm = 10 + 90 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * norm)) for w in set(words_of(text)) if w in c)
            scores += [(-score, i)] if score > 0 and i is not None else []
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top])]
    return out


@pytest.fixture(scope="module")
def texts():
    pick, words = random.Random(4), [f"w{i}" for i in range(60)]
    return [" ".join(pick.choices(words, [1 / (i + 1) for i in range(60)], k=pick.randint(0, 80))) for _ in range(1500)]


def test_ranks_equal_those_of_all_scores(spark, texts):
    # Copies tie; one text is much longer than the others.
    docs = [*enumerate(texts[:300]), (300, texts[0]), (301, texts[0]), (302, None), (303, ""), (None, texts[1]), (304, texts[2] * 500)]
    items = [(1, texts[0]), (2, "W1 w59, é"), (3, None), (4, "..."), (5, "nowhere"), (6, texts[7]), (6, texts[7])]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string").withColumn("score", F.lit("x"))
    found = ranked_search.rank_documents(frame(docs, "doc_id"), frame(items, "item_id"), top=5)
    assert sorted(map(tuple, found.collect())) == plain_ranks(docs, items[:-1], 5)
    assert ranked_search.rank_documents(frame(docs, "doc_id").limit(0), frame(items, "item_id")).count() == 0
    assert ranked_search.rank_documents(frame(docs, "doc_id"), frame(items, "item_id").limit(0)).count() == 0


def test_intervals_are_cut_without_losing_documents(texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHORT", 4)
    queries = ranked_search.Queries([0, 1, 2], [texts[5], "w3 w40", "w59"])
    search, scores = ranked_search.Search(queries, 10), {}
    for start in range(0, len(texts), 500):
        counts = [Counter(queries.numbers[w] for w in words_of(t) if w in queries.numbers) for t in texts[start:start + 500]]
        term, doc, score = (np.array(x) for x in zip(*((t, i, 1000 * n // (t + 1)) for i, c in enumerate(counts) for t, n in c.items()), strict=True))
        search.add(ranked_search.PostingIndex(len(counts), term, doc, score), np.arange(start, start + len(counts)))
        for t, i, s in zip(term.tolist(), doc.tolist(), score.tolist(), strict=True):
            for q in range(3):
                if t in queries.terms[queries.starts[q]:queries.starts[q] + queries.sizes[q]]:
                    scores[q, start + i] = scores.get((q, start + i), 0) + s
    want = [(q, i, -s) for q in range(3) for s, i in sorted((-s, i) for (p, i), s in scores.items() if p == q)[:10]]
    assert list(zip(search.query.tolist(), search.doc.tolist(), search.score.tolist(), strict=True)) == want


def test_whitened_vectors_equal_a_plain_calculation(spark):
    pick = np.random.default_rng(1)
    vectors = (pick.normal(size=(200, 12)) @ pick.normal(size=(12, 12))).astype(np.float32)
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v.tolist(), "n", i) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "n", 7)] + [(900 + i, v, None, 0) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, row int").repartition(5)
    found = whitening.whitened_components(frame, components=3).collect()
    x = np.floor(1024 * np.vstack((vectors, vectors[7:8])).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 3 * n and found[0].identity_error < 1e-9
    for r in found:
        i = r.row.vec_id
        assert r.n == n and r.deviation == int(((n * x[i] - sums) ** 2).sum())
        want = (x[i] - sums / n) @ directions[:, -r.component] / math.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(want)) < 1e-9 and abs(r.explained - values[-r.component] / values.sum()) < 1e-12


def test_vectors_without_variance_and_of_several_lengths(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [1e9, 2.0, 3.0]), (4, [-1e9, 2.5, 3.0]), (5, [1e30, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.row.vec_id, r.component): r for r in whitening.whitened_components(frame).collect()}
    assert sorted(found) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (4, 1), (4, 2), (4, 3)]
    assert found[1, 1].whitened is None and found[1, 1].n == 2 and abs(abs(found[3, 1].whitened) - 1) < 1e-9
    assert found[3, 1].deviation == (2 * 1024 * 10**9) ** 2 + 512**2
    assert whitening.whitened_components(frame.limit(0)).count() == 0
