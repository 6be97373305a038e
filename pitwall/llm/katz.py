"""Word-pair language model with Katz backoff, counted and applied at corpus scale.

Documents are encoded in chunks. Every chunk sends its distinct words and word pairs, with their
training counts, to the parts of the count table that hold their hashes; each part adds up the
counts and answers every chunk. A second exchange does the same for the backoff weight of each
context, so that the probabilities of all words after a context sum to one. Keys travel as sorted,
compressed blocks; a word that is frequent everywhere is one entry per chunk.

Counts up to CUTOFF are discounted by Good-Turing. An unseen pair is scored by the context's backoff
weight and the single word's probability, a word never seen by what discounting leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.language import fold
from pitwall.llm.staging import small_batches, staged
from pitwall.llm.words import grouped, hash_texts, mix

CHUNK_BYTES = 8 << 20
#: Text whose n-grams one part of the tables holds.
PART_BYTES = 16 << 20
LEAST_PARTS = 64
CUTOFF = 5
#: Counts that every context leaves to words never seen after it, besides what is discounted.
SPARE = 0.1
END = np.uint64(0x5851F42D4C957F2D)
WORDS, PAIRS = 1, 2

CHUNKS = "chunk long, ids array<long>, held array<boolean>, ends binary, words binary, codes binary"
ASKED = "part int, chunk long, kind int, keys binary, counts binary"
ANSWERS = "part int, chunk long, kind int, counts binary, tally array<long>"
PARTIAL = ("chunk long, ids array<long>, held array<boolean>, n_tokens array<long>, n_known array<long>, base array<double>, score array<double>, "
           "open_docs binary, open_words binary, words binary, left binary, taken binary, sizes binary")
SHARES = "part int, chunk long, keys binary, left binary, taken binary, sizes binary"
WEIGHTS = "part int, chunk long, weights binary"


def pack(values: np.ndarray) -> bytes:
    """Compress an array byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).reshape(-1)


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "<u8"), dtype=np.uint64)


def _slices(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part's keys begin in a sorted array of keys."""
    starts = np.array([(p << 64) // parts for p in range(parts)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()), "array<boolean>": pa.list_(pa.bool_())}
    fields = [f.split(" ") for f in schema.split(", ")]
    return pa.record_batch([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, held, texts = (c.to_pylist() for c in batch.columns)
        for i, j in grouped(texts, CHUNK_BYTES):
            hashes, at = hash_texts(texts[i:j])
            words, codes = np.unique(np.insert(hashes, at[1:], END), return_inverse=True)
            ends = at[1:] + np.arange(1, j - i + 1)
            yield _batch(CHUNKS, [(chunk, ids[i:j], held[i:j], pack(ends.astype("<i8")), pack_sorted(words), pack(codes.astype("<u4")))])
            chunk += 1


def _pairs(words: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before every token, and the hash of both; the end of a text precedes the next."""
    before = np.concatenate([[np.searchsorted(words, END)], codes[:-1]]).astype(np.int64)
    return before, mix(words[before] * np.uint64(0x9E3779B97F4A7C15) + words[codes])


def _ask(parts: int):
    """Distinct words and pairs of every chunk, with their counts in training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, codes, ends = unpack_sorted(row["words"]), unpack(row["codes"], "<u4"), unpack(row["ends"], "<i8")
                learned = np.repeat(~np.array(row["held"], bool), np.diff(ends, prepend=0))
                pairs, which = np.unique(_pairs(words, codes)[1], return_inverse=True)
                for kind, keys, own in ((WORDS, words, codes), (PAIRS, pairs, which)):
                    counts = np.bincount(own[learned], minlength=len(keys)).astype("<u4")
                    at = _slices(keys, parts)
                    rows = [(p, row["chunk"], kind, pack_sorted(keys[a:b]), pack(counts[a:b])) for p, (a, b) in enumerate(zip(at, at[1:])) if b > a]
                    yield _batch(ASKED, rows)
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Total counts of one part, returned to every chunk in the order it asked.

    The lowest bit marks the one chunk that speaks for a key. ``tally`` holds the part's tokens,
    distinct keys, and keys seen once, twice and so on.
    """
    rows = table.to_pylist()
    keys = [unpack_sorted(r["keys"]) for r in rows]
    counts = np.concatenate([unpack(r["counts"], "<u4") for r in rows])
    distinct, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(which, counts, len(distinct)).astype(np.int64)
    answer = totals[which] << 1
    answer[first] |= 1
    tally = [int(totals.sum()), int((totals > 0).sum()), *np.bincount(np.minimum(totals, CUTOFF + 2), minlength=CUTOFF + 3)[1 : CUTOFF + 2].tolist()]
    cut = np.split(answer, np.cumsum([len(k) for k in keys])[:-1])
    return pa.Table.from_batches([_batch(ANSWERS, [(r["part"], r["chunk"], r["kind"], pack(a.astype("<u8")), tally if not i else None) for i, (r, a) in enumerate(zip(rows, cut))])])


def good_turing(seen: list[int]) -> np.ndarray:
    """Share of each count from 0 to CUTOFF that is kept, from how many n-grams have each count.

    Where the counts of counts do not fall smoothly enough for a share between 0 and 1, it is 1.
    """
    kept = np.ones(CUTOFF + 2)
    once, beyond = seen[0], (CUTOFF + 1) * seen[CUTOFF]
    for r in range(1, CUTOFF + 1):
        if once > beyond and seen[r - 1]:
            share = ((r + 1) * seen[r] / (r * seen[r - 1]) - beyond / once) / (1 - beyond / once)
            kept[r] = share if 0 < share < 1 else 1.0
    return kept


def _kept(discounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, CUTOFF + 1)]


class SingleWords:
    """Discounted probabilities of single words; all words never seen share one."""

    def __init__(self, tally: list[int]):
        self.tokens, self.kinds = tally[0], tally[1]
        self.discounts = good_turing(tally[2:])
        freed = sum((1 - self.discounts[r]) * r * tally[1 + r] for r in range(1, CUTOFF + 1)) / max(1, self.tokens)
        self.unseen = max(freed, 1 / (self.tokens + 1))
        self.scale = (1 - self.unseen) / (1 - freed) if freed < 1 else 0.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.scale * _kept(self.discounts, counts) * counts / max(1, self.tokens), self.unseen)


def _per_doc(values: np.ndarray, ends: np.ndarray) -> list:
    return np.add.reduceat(values, np.concatenate([[0], ends[:-1]])).tolist()


def _score(single: SingleWords, discounts: np.ndarray):
    """Score what the counts settle; list the contexts whose backoff weight is still to come."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, codes, ends = unpack_sorted(row["words"]), unpack(row["codes"], "<u4").astype(np.int64), unpack(row["ends"], "<i8")
                answers = sorted(row["answers"], key=lambda a: (a["kind"], a["part"]))
                of_words, of_pairs = (np.concatenate([unpack(a["counts"], "<i8") for a in answers if a["kind"] == k]) for k in (WORDS, PAIRS))
                counts, pair_counts = of_words >> 1, of_pairs >> 1
                before, keys = _pairs(words, codes)
                _, first, which = np.unique(keys, return_index=True, return_inverse=True)
                chance, n = single.probabilities(counts), pair_counts[which]
                known = n > 0
                score = np.log10(np.where(known, _kept(discounts, n) * n / (counts[before] + SPARE), chance[codes]))
                waiting = np.flatnonzero(~known & (counts[before] > 0))
                owned = np.flatnonzero((of_pairs & 1 == 1) & (pair_counts > 0))
                context, c = before[first[owned]], pair_counts[owned]
                left = np.bincount(context, (1 - _kept(discounts, c)) * c, len(words))
                taken = np.bincount(context, chance[codes[first[owned]]], len(words))
                base = np.log10((counts[codes] + 1) / (single.tokens + single.kinds + 1))
                docs = np.searchsorted(ends, waiting, side="right")
                yield _batch(PARTIAL, [(
                    row["chunk"], row["ids"], row["held"], np.diff(ends, prepend=0).tolist(), _per_doc((counts[codes] > 0).astype(np.int64), ends), _per_doc(base, ends), _per_doc(score, ends),
                    pack(docs.astype("<u4")), pack(before[waiting].astype("<u4")), row["words"], pack(left), pack(taken), pack(counts))])
    return run


def _share(parts: int):
    """What each chunk knows about the contexts it speaks for or asks about."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data, *columns in zip(*(c.to_pylist() for c in batch.columns)):
                words = unpack_sorted(data)
                left, taken, sizes = (unpack(c, kind) for c, kind in zip(columns, ("<f8", "<f8", "<i8")))
                at = _slices(words, parts)
                yield _batch(SHARES, [(p, chunk, pack_sorted(words[a:b]), pack(left[a:b]), pack(taken[a:b]), pack(sizes[a:b])) for p, (a, b) in enumerate(zip(at, at[1:])) if b > a])
    return run


def _weigh(table: pa.Table) -> pa.Table:
    """Backoff weight of every context of one part, as a decimal logarithm, for each chunk."""
    rows = table.to_pylist()
    keys = [unpack_sorted(r["keys"]) for r in rows]
    distinct, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    left, taken = (np.bincount(which, np.concatenate([unpack(r[c], "<f8") for r in rows]), len(distinct)) for c in ("left", "taken"))
    sizes = np.concatenate([unpack(r["sizes"], "<i8") for r in rows])[first]
    weights = np.log10((left + SPARE) / (sizes + SPARE) / np.maximum(1 - taken, 1e-12))
    cut = np.split(weights[which], np.cumsum([len(k) for k in keys])[:-1])
    return pa.Table.from_batches([_batch(WEIGHTS, [(r["part"], r["chunk"], pack(w)) for r, w in zip(rows, cut)])])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            weights = np.concatenate([unpack(a["weights"], "<f8") for a in sorted(row["answers"], key=lambda a: a["part"])])
            docs, words = unpack(row["open_docs"], "<u4"), unpack(row["open_words"], "<u4")
            score = np.array(row["score"]) + np.bincount(docs, weights[words], len(row["ids"]))
            yield pa.record_batch([pa.array(row["ids"], pa.int64()), pa.array(row["held"], pa.bool_()), pa.array(row["n_tokens"], pa.int64()), pa.array(row["n_known"], pa.int64()),
                                   pa.array(row["base"], pa.float64()), pa.array(score)], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame) -> DataFrame:
    """Decimal log probability of every text, under a model of the rows where ``held_out`` is false.

    Takes (doc_id, text, held_out) and returns them without the text, with ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single words
    with one added to every count) and ``score``. A null text is only an end. Without any training
    document every token is one that was never seen.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "held_out", F.col("text").cast("binary").alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // PART_BYTES)
    chunks = staged(rows.mapInArrow(_encode, CHUNKS), "lm-chunks")
    asked = chunks.mapInArrow(_ask(parts), ASKED)
    answers = staged(asked.groupBy("part", "kind").applyInArrow(_add_up, ANSWERS), "lm-counts")
    sums = answers.where("tally is not null").groupBy("kind").agg(*(F.sum(F.col("tally")[i]) for i in range(CUTOFF + 3))).collect()
    tallies = {r[0]: list(r[1:]) for r in sums}
    empty = [0] * (CUTOFF + 3)
    single, discounts = SingleWords(tallies.get(WORDS, empty)), good_turing(tallies.get(PAIRS, empty)[2:])
    gathered = answers.groupBy("chunk").agg(F.collect_list(F.struct("kind", "part", "counts")).alias("answers"))
    partial = staged(chunks.join(gathered, "chunk").mapInArrow(_score(single, discounts), PARTIAL), "lm-scores")
    shares = partial.select("chunk", "words", "left", "taken", "sizes").mapInArrow(_share(parts), SHARES)
    weights = shares.groupBy("part").applyInArrow(_weigh, WEIGHTS).groupBy("chunk").agg(F.collect_list(F.struct("part", "weights")).alias("answers"))
    open_scores = partial.drop("words", "left", "taken", "sizes").join(weights, "chunk")
    scored = open_scores.mapInArrow(_finish, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(single.tokens).cast("long"))


def language_model_report(docs: DataFrame) -> DataFrame:
    """Score of every document under a model of six of seven folds."""
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))
