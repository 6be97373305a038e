"""Ranked search, exact copies and periodic runs against brute-force versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import copies, periodic_runs, ranked_search
from pitwall.llm.words import hash_texts

DOCS = "doc_id long, text string, row string, score int, id long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows():
    """Documents with ties, copies that differ in case, nulls in every column, repeated rows and a long text."""
    chance = random.Random(11)
    words = [f"{a}{b}" for a in ("ba", "Ko", "li", "mÉ", "tu", "7") for b in ("ran", "so", "fit", "del", "x-y")]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(chance.choices(words, weights, k=n))
    texts = [text(chance.randint(1, 60)) for _ in range(300)]
    texts += [texts[3]] * 9 + [texts[5].upper(), texts[5].lower(), "", None, None, " ", "!?", "É", "é", text(120_000)]
    texts += [texts[-1], texts[-1][:-1] + "#"]
    out = [(i * 3 % 997, t, "r", i, None) for i, t in enumerate(texts)]
    return [*out, out[7], out[7], (None, texts[9], None, None, None), (None, "only here", None, None, None)]


def _ranking(rows, query, k):
    terms = [Counter(TERM.findall((r[1] or "").translate(LOWER))) for r in rows]
    n_docs, n_words = sum(1 for t in terms if t), sum(sum(t.values()) for t in terms)
    scores = []
    for row, found in zip(rows, terms):
        m = 50 + 50 * sum(found.values()) * n_docs // max(n_words, 1)
        total = 0
        for term in set(TERM.findall((query or "").translate(LOWER))):
            if found[term]:
                df = sum(term in t for t in terms)
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                total += w * (1_000_000_000 * found[term] // (1000 * found[term] + 20 * m))
        if total > 0:
            scores.append((-total, row[0] is None, row[0] or 0))
    return [(rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("k", [1, 12, 1000])
def test_ranked_search_equals_scoring_everything(spark, rows, k, monkeypatch):
    queries = [(1, "tuso LIRAN 7fit"), (2, "x"), (3, None), (4, "..."), (5, "nowhere"), (6, rows[9][1]), (6, "only"), (None, "É kodel")]
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 6)  # several passes over the index
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = defaultdict(list)
    for r in ranked_search.search(ranked_search.index_documents(docs), spark.createDataFrame(queries, "item_id long, text string"), k).collect():
        found[r.item_id].append((r["rank"], r.doc_id, r.score))
    want = defaultdict(list)
    for item, text in queries:
        want[item] += _ranking(rows, text, k)
    assert {i: sorted(f, key=str) for i, f in found.items()} == {i: sorted(w, key=str) for i, w in want.items() if w}


def test_search_stops_before_reading_the_lists():
    """With few results wanted, the best positions end a search early, and with the right documents."""
    texts = [f"common filler{i} {'rare ' * (i % 50 == 7)}".encode() for i in range(4000)]
    batch = pa.record_batch([pa.array(range(4000), pa.int64()), pa.array(texts, pa.binary())], names=["doc_id", "text"])
    (row,) = next(ranked_search._index_shards(iter([batch]))).to_pylist()
    terms = np.unique(hash_texts([b"common rare"], ranked_search.ALPHANUMERIC)[0])
    shard = ranked_search.Shard(row, terms, np.array([900, 900]), 4000, 8080)
    read = []
    shard.by_worth = type("Counted", (np.ndarray,), {"__getitem__": lambda self, at: read.append(np.size(at)) or np.asarray(self)[at]})((len(shard.by_worth),), np.int64, shard.by_worth.copy())
    none = np.zeros(0, np.int64)
    scores, ids = shard.search(np.array([0, 1]), 5, (none, none))
    assert ids.tolist() == [7, 57, 107, 157, 207] and len(set(scores.tolist())) == 1
    assert sum(read) < 1000


def test_search_of_empty_tables(spark, rows):
    docs, queries = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, "so")], "item_id long, text string")
    assert ranked_search.search_report(docs.limit(0), queries).count() == 0
    assert ranked_search.search_report(docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("fold", [None, 3])
def test_exact_copies(spark, rows, fold):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1] or "").translate(LOWER)].append(r[0])
    found = copies.find_copies(spark.createDataFrame(rows, DOCS).repartition(7), fold).collect()
    assert len(found) == len(rows)
    kept = Counter()
    for r in found:
        text = (r.row.text or "").translate(LOWER)
        ids = groups[text]
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert r.group_size == len(ids) and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert not r.kept or r.row.doc_id == r.keep_id
        kept[text] += r.kept
    assert set(kept.values()) == {1} and len(kept) == len(groups)


def test_rows_without_copies_keep_their_columns(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    assert copies.drop_copies(docs).schema == docs.schema
    assert copies.drop_copies(docs.limit(0)).count() == 0


def test_hashes_of_pieces_join():
    chance = random.Random(2)
    for left in (0, 1, 4096, 300_000):
        for right in (0, 5, 4097, copies.PIECE):
            a, b = chance.randbytes(left), chance.randbytes(right)
            assert (copies.join_hashes(copies.text_hash(a), copies.text_hash(b), right) == copies.text_hash(a + b)).all()
    value = [sum(c * pow(int(base), 4 - i, int(p)) for i, c in enumerate(b"hello")) % int(p) for base, p in zip(copies.BASES, copies.PRIMES)]
    assert copies.text_hash(b"hello").tolist() == value


def _runs(words, repeats, min_words):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i - start + period >= max(repeats * period, min_words):
                found.setdefault((start, i - start + period), period)
            i += i == start
    return sorted((start, period, length) for (start, length), period in found.items())


@pytest.mark.parametrize("repeats, min_words", [(4, 6), (2, 2), (3, 10)])
def test_periodic_runs(spark, repeats, min_words):
    chance = random.Random(repeats)
    texts = ["", None, " \n", "a", "a a a a a", "a a a a a a", "ab " * 5000, "Ab ab " * 9, ("x y z " * 700 + "w ") * 6]
    for _ in range(250):
        kinds, n = chance.choice([1, 2, 3, 40]), chance.choice([7, 40, 300])
        words = [f"w{chance.randrange(kinds)}" for _ in range(n)]
        at, period = chance.randrange(n), chance.randint(1, 60)
        texts.append("\t ".join(w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)))
    texts += texts[-2:]
    docs = spark.createDataFrame([(i, t, None, i, i) for i, t in enumerate(texts)] + [(None, "b " * 9, None, None, None)], DOCS)
    rows = periodic_runs.periodic_runs(docs, repeats, min_words).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = (r.row.text or "").split()
        want = _runs(words, repeats, min_words)
        assert [(x.start, x.period, x.length) for x in r.runs] == want
        dropped = {i for start, period, length in want for i in range(start + period, start + length)}
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped) and r.n_words == len(words)


def test_runs_report(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b c c c c c c"), (2, None)], "doc_id long, text string")
    first, second = sorted(periodic_runs.runs_report(docs).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 2, 9, 6, 1, 6000, digest("1,8,2\n9,6,1\n"), digest("x a b c"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert periodic_runs.runs_report(docs.limit(0)).count() == 0
