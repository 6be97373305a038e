"""Ranked word search over document shards with the best position algorithm.

Documents are indexed shard by shard: which documents of a shard hold a word, and how often. A search
gives every word its weight in the whole corpus, orders each shard's lists by what an entry adds to a
score, and reads them from the top. A document that turns up is looked up in all lists at once, which
also shows its place in each. The best position of a list is the last one before which every entry has
been seen, however it was found. Documents not seen yet stand behind it in every list, so the entries
there bound their scores. A shard is done when that bound is strictly below the last score that still counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.staging import small_batches, staged
from pitwall.llm.words import ALPHANUMERIC, grouped, hash_texts

SHARD_BYTES = 8 << 20
#: Words of the queries that one pass over the index answers.
BLOCK_TERMS = 1 << 18
FIRST_READ = 32
NO_ID = (1 << 63) - 1
INDEX = "ids array<long>, lengths binary, terms binary, bounds binary, docs binary, counts binary, n_docs long, n_words long"


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(sorted_columns[0]), dtype=bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for i, j in grouped(texts, SHARD_BYTES):
            hashes, at = hash_texts(texts[i:j], ALPHANUMERIC)
            lengths = np.diff(at)
            order = np.argsort(hashes, kind="stable")
            word, doc = hashes[order], np.repeat(np.arange(j - i, dtype=np.int32), lengths)[order]
            entries = _starts(word, doc)
            counts = np.diff(np.append(entries, len(word))).astype(np.int32)
            word, doc = word[entries], doc[entries]
            lists = _starts(word)
            columns = (lengths, word[lists], np.append(lists, len(word)), doc, counts)
            row = [ids[i:j], *(c.tobytes() for c in columns), int((lengths > 0).sum()), int(lengths.sum())]
            types = [pa.list_(pa.int64())] + [pa.binary()] * 5 + [pa.int64()] * 2
            names = ["ids", "lengths", "terms", "bounds", "docs", "counts", "n_docs", "n_words"]
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names=names)


def index_documents(docs: DataFrame) -> DataFrame:
    """An index of every word of every document: one row per shard, stored in the scratch folder.

    Words are runs of ASCII letters, digits and everything beyond ASCII; only A-Z is lower-cased.
    Any number of searches can use it. A null text has no words; repeated rows are documents of their own.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return staged(texts.mapInArrow(_index_shards, INDEX), "word-index")


def _documents_with(terms: np.ndarray):
    """In how many documents of each shard every searched word occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for own, bounds in zip(*(c.to_pylist() for c in batch.columns)):
                _, a, b = np.intersect1d(terms, np.frombuffer(own, np.uint64), assume_unique=True, return_indices=True)
                total[a] += np.diff(np.frombuffer(bounds, np.int64))[b]
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["term", "n"])
    return run


class Shard:
    """The lists of one shard for the searched words, in document order and in order of their worth."""

    def __init__(self, row: dict, terms: np.ndarray, weights: np.ndarray, n_docs: int, n_words: int):
        lengths, bounds = np.frombuffer(row["lengths"], np.int64), np.frombuffer(row["bounds"], np.int64)
        held, a, b = np.intersect1d(terms, np.frombuffer(row["terms"], np.uint64), assume_unique=True, return_indices=True)
        sizes = np.diff(bounds)[b]
        self.bounds = np.zeros(len(terms) + 1, dtype=np.int64)
        self.bounds[a + 1] = sizes
        self.bounds = np.cumsum(self.bounds)
        term = np.repeat(a, sizes)
        entry = np.arange(len(term)) - np.repeat(self.bounds[a] - bounds[b], sizes)
        self.size = max(len(lengths), 1)
        self.doc = np.frombuffer(row["docs"], np.int32)[entry].astype(np.int64)
        count = np.frombuffer(row["counts"], np.int32)[entry].astype(np.int64)
        length = 50 + 50 * lengths * n_docs // max(n_words, 1)
        self.worth = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[self.doc]))
        self.key = term * self.size + self.doc
        self.by_worth = np.lexsort((-self.worth, term))
        self.place = np.empty(len(term), dtype=np.int64)
        self.place[self.by_worth] = np.arange(len(term))
        ids = row["ids"]
        self.ids = np.array([NO_ID if i is None else i for i in ids], dtype=np.int64)

    def search(self, terms: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) among ``best`` and this shard's documents."""
        low, high = self.bounds[terms], self.bounds[terms + 1]
        terms, low, high = terms[high > low], low[high > low], high[high > low]
        known, seen = np.zeros(self.size, dtype=bool), np.zeros(len(self.doc) + 1, dtype=bool)
        position, depth, step = low.copy(), 0, FIRST_READ
        while True:
            last = best[0][-1] if len(best[0]) == k else 0
            behind = position < high
            if self.worth[self.by_worth[position[behind]]].sum() < max(last, 1):
                return best
            read = low[:, None] + np.arange(depth, depth + step)
            docs = np.unique(self.doc[self.by_worth[read[read < high[:, None]]]])
            docs = docs[~known[docs]]
            known[docs] = True
            wanted = (terms[:, None] * self.size + docs).ravel()
            at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            held = self.key[at] == wanted
            scores = np.where(held, self.worth[at], 0).reshape(len(terms), -1).sum(axis=0)
            seen[self.place[at[held]]] = True
            for i, (p, end) in enumerate(zip(position, high)):
                gap = seen[p:end].argmin() if p < end else 0
                position[i] = end if p < end and seen[p + gap] else p + gap
            good = scores >= max(last, 1)
            best = _best(np.append(best[0], scores[good]), np.append(best[1], self.ids[docs[good]]), k)
            depth, step = depth + step, 2 * step


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(queries: list[np.ndarray], terms: np.ndarray, weights: np.ndarray, n_docs: int, n_words: int, k: int):
    """Each task's best documents; what it found in earlier shards lets later ones stop sooner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(queries)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, terms, weights, n_docs, n_words)
                best = [shard.search(q, k, b) for q, b in zip(queries, best)]
        number = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        scores, ids = (np.concatenate([none, *(b[x] for b in best)]) for x in (0, 1))
        yield pa.record_batch([pa.array(number), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])
    return run


def _query_blocks(queries: DataFrame, column: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes of the queries, a bounded number of words at a time."""
    ids, words, size = [], [], 0
    for row in queries.select(F.col(column), F.col("text").cast("binary")).toLocalIterator():
        found = np.unique(hash_texts([row[1]], ALPHANUMERIC)[0])
        if size and size + len(found) > BLOCK_TERMS:
            yield ids, words
            ids, words, size = [], [], 0
        ids, words, size = [*ids, row[0]], [*words, found], size + len(found)
    yield ids, words


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "item_id") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every query, best first.

    A word found in few documents weighs more, further occurrences in a document add less and less, and
    long documents count less. Equal scores rank by ascending id; documents without an id come last. Only
    scores above 0 count, so a query without words, or without a document that holds one, has no
    rows. Every row of ``queries`` is ranked by itself, also where ids repeat or are missing.
    """
    spark = index.sparkSession
    small_batches(spark)
    n_docs, n_words = (v or 0 for v in index.agg(F.sum("n_docs"), F.sum("n_words")).first())
    found = None
    for ids, words in _query_blocks(queries, id_column):
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        counts = index.select("terms", "bounds").mapInArrow(_documents_with(terms), "term long, n long")
        weights = np.zeros(len(terms), dtype=np.int64)
        for term, n in counts.groupBy("term").agg(F.sum("n")).collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        numbers = [np.searchsorted(terms, w) for w in words]
        run = _search(numbers, terms, weights, n_docs, n_words, k)
        scored = index.mapInArrow(run, "query long, doc_id long, score long")
        # The best of many tasks meet in two steps, so that no query's candidates are one long list.
        order = [F.desc("score"), F.asc("doc_id")]
        for by in (["query", F.pmod(F.spark_partition_id(), F.lit(64))], ["query"]):
            scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, {id_column} {queries.schema[id_column].dataType.simpleString()}")
        rows = scored.join(names, "query").select(id_column, "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
        found = rows if found is None else found.union(rows)
    return found


def search_report(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """The 50 best documents for every item of a benchmark."""
    return search(index_documents(docs), queries)
