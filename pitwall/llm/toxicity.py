"""Toxicity scores from a factorization machine over hashed words.

Besides a weight, each word has a short vector; the inner product of two words' vectors is the
weight of the pair, so that words can count more together than alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.language import fold
from pitwall.llm.staging import small_batches
from pitwall.llm.words import ALPHANUMERIC, grouped, hash_texts

HASH_BITS = 18
FACTORS = 4
#: Labelled documents that the model is fitted on, chosen by a hash of their id.
SAMPLE_DOCS = 20_000
#: A word counts if at least this many sample documents hold it.
LEAST_DOCS = 5
#: How far toxic documents must be over- or under-represented among those with a word, in standard
#: deviations, for the word to take part in full; and how fast its part shrinks below that.
FULL_LEANING, SHRINKAGE = 6.0, 8
EPOCHS = 25
RATE, DECAY = 0.3, 1e-5
BATCH = 256


def hashed_terms(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term numbers of each text in a row, and the text that each belongs to."""
    hashes, at = hash_texts(texts, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    pairs = np.unique((owner << HASH_BITS) | (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    return pairs & ((1 << HASH_BITS) - 1), pairs >> HASH_BITS


def leanings(terms: np.ndarray, owner: np.ndarray, labels: np.ndarray, among: np.ndarray) -> np.ndarray:
    """How far each term leans to one label in the documents ``among``, in standard deviations."""
    n = among.sum()
    share = np.clip(labels[among].mean() if n else 0.0, 1e-3, 1 - 1e-3)
    terms, owner = terms[among[owner]], owner[among[owner]]
    counts = np.bincount(terms, minlength=1 << HASH_BITS)
    toxic = np.bincount(terms, labels[owner], 1 << HASH_BITS)
    chance = np.maximum(counts * (1 - counts / max(n, 1)), 1) * share * (1 - share)
    return np.where(counts >= LEAST_DOCS, np.abs(toxic - share * counts) / np.sqrt(chance), 0)


class FactorizationMachine:
    """Logistic factorization machine over sets of terms, fitted with Adagrad.

    Every term found in enough documents takes part, scaled by how far it leans to one label: in all
    documents, or in those with a leaning term. The second finds words that matter only next to another,
    such as a neutral mention that turns an insult into abuse. Without the scale, thousands of words
    that lean by chance would drown the rest.
    """

    def __init__(self, terms: np.ndarray, owner: np.ndarray, labels: np.ndarray):
        share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
        used = np.flatnonzero(np.bincount(terms, minlength=1 << HASH_BITS) >= LEAST_DOCS)
        alone = leanings(terms, owner, labels, np.ones(len(labels), bool))
        beside = np.zeros(len(labels), bool)
        beside[owner[alone[terms] >= FULL_LEANING]] = True
        leaning = np.maximum(alone, leanings(terms, owner, labels, beside))[used]
        scale = np.append(np.minimum(leaning / FULL_LEANING, 1) ** SHRINKAGE, 0)[:, None]
        #: Row of every term, the last one for terms that do not count.
        self.row = np.full(1 << HASH_BITS, len(used), np.int32)
        self.row[used] = np.arange(len(used))
        chance = np.random.default_rng(7)
        self.bias = float(np.log(share / (1 - share)))
        self.weights = np.concatenate([np.zeros((len(used) + 1, 1)), chance.normal(0, 0.01, (len(used) + 1, FACTORS))], axis=1)
        self._fit(terms, owner, labels, scale, chance)
        self.weights = (self.weights * scale).astype(np.float32)

    def _fit(self, terms: np.ndarray, owner: np.ndarray, labels: np.ndarray, scale: np.ndarray, chance: np.random.Generator) -> None:
        rows = self.row[terms]
        owner, rows = owner[rows < len(self.weights) - 1], rows[rows < len(self.weights) - 1]
        first = np.searchsorted(owner, np.arange(len(labels) + 1))
        seen, bias_seen = np.full_like(self.weights, 1e-2), 1.0
        for _ in range(EPOCHS):
            order = chance.permutation(len(labels))
            for at in range(0, len(order), BATCH):
                docs = order[at : at + BATCH]
                sizes = first[docs + 1] - first[docs]
                place = np.repeat(np.arange(len(docs)), sizes)
                own = rows[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[docs], sizes)]
                w = self.weights[own] * scale[own]
                score, sums = self._score(w, place, len(docs))
                error = 1 / (1 + np.exp(-score)) - labels[docs]
                slope = scale[own] * error[place, None] * np.concatenate([np.ones((len(own), 1)), sums[place] - w[:, 1:]], axis=1)
                touched, back = np.unique(own, return_inverse=True)
                gradient = np.stack([np.bincount(back, slope[:, k], len(touched)) for k in range(FACTORS + 1)], axis=1) / len(docs) + DECAY * self.weights[touched]
                seen[touched] += gradient**2
                self.weights[touched] -= RATE * gradient / np.sqrt(seen[touched])
                bias_seen += error.mean() ** 2
                self.bias -= RATE * error.mean() / np.sqrt(bias_seen)

    def _score(self, weights: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        total = np.stack([np.bincount(owner, weights[:, k], n) for k in range(FACTORS + 1)], axis=1)
        squares = np.bincount(owner, (weights[:, 1:] ** 2).sum(axis=1), n)
        return self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2, total[:, 1:]

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        terms, owner = hashed_terms(texts)
        rows = self.row[terms]
        known = rows < len(self.weights) - 1
        score, _ = self._score(self.weights[rows[known]], owner[known], len(texts))
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, found = batch.column(1).to_pylist(), []
        for i, j in grouped(texts):
            terms, owner = hashed_terms(texts[i:j])
            found += [t.astype("<i4").tobytes() for t in np.split(terms, np.searchsorted(owner, np.arange(1, j - i)))]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["toxic", "terms"])


def fit_toxicity(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> FactorizationMachine:
    """Fit on about ``sample_docs`` rows of (doc_id, text, toxic); rows without a label are left out.

    Repeated rows count as often as they occur, also with different labels.
    """
    usable = labelled.where("toxic is not null")
    share = min(1.0, sample_docs / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    table = drawn.select(F.col("toxic").cast("int").alias("toxic"), F.col("text").cast("binary").alias("text")).mapInArrow(_terms, "toxic int, terms binary").toArrow()
    sets = [np.frombuffer(t, "<i4") for t in table.column("terms").to_pylist()]
    terms = np.concatenate(sets) if sets else np.zeros(0, np.int32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    return FactorizationMachine(terms, owner, table.column("toxic").to_numpy().astype(float))


def _predict(model: FactorizationMachine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = [model.scores(texts[i:j]) for i, j in grouped(texts)]
            if scores:
                yield pa.record_batch([batch.column(0), pa.array(np.concatenate(scores), pa.float64())], names=["row", "score"])
    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(row, score) for every row of ``docs``; a null or empty text gets the usual share of toxic ones."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_predict(fit_toxicity(labelled)), f"row {rows.schema['row'].dataType.simpleString()}, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, learned from the labels of four of five folds."""
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    slim = docs.select("doc_id", "text", held_out.alias("held_out"))
    found = score_toxicity(slim, slim.where("not held_out").join(labels.select("doc_id", "toxic"), "doc_id"))
    return found.select("row.doc_id", "row.held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
