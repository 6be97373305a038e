"""Exact copies of documents, found by fingerprints and confirmed on their text.

A text's fingerprint is a polynomial of its bytes modulo four primes. Pieces are hashed by themselves,
many at once, and joined: the fingerprint of ``a + b`` is that of ``a`` shifted by the length of ``b``, plus
that of ``b``. Texts of equal fingerprints are then compared piece by piece. Fingerprints under which
texts differ are split by a digest of the text, so that a chance match never joins two documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import small_batches, staged

#: The largest primes below 2**31: products of two residues fit 64 bits.
PRIMES = np.array([2147483647, 2147483629, 2147483587, 2147483579], dtype=np.uint64)
BASES = np.array([1000003, 10000019, 100000007, 1000000007], dtype=np.uint64)
#: Bytes hashed by one row of a matrix product, whose sums stay exact in double precision (255 * 2**31 * 2**12 < 2**53).
BLOCK = 1 << 12
PIECE = 1 << 18
PRINT = ["n_bytes", "high", "low"]


def _power(n: int) -> np.ndarray:
    return np.array([pow(int(b), n, int(p)) for b, p in zip(BASES, PRIMES)], dtype=np.uint64)


def _factors() -> np.ndarray:
    rows = [np.ones(4, dtype=np.uint64)]
    for _ in range(BLOCK - 1):
        rows.append(rows[-1] * BASES % PRIMES)
    return np.array(rows[::-1], dtype=np.float64)


FACTORS = _factors()
BLOCK_SHIFT = _power(BLOCK)


def _hash_piece(piece: bytes) -> np.ndarray:
    """Residues of one piece: all its blocks at once, then neighbours joined in pairs."""
    rows = max(-(-len(piece) // BLOCK), 1)
    filled = np.zeros(rows * BLOCK)  # zeros in front leave the polynomial as it is
    filled[rows * BLOCK - len(piece):] = np.frombuffer(piece, np.uint8)
    hashes, shift = (filled.reshape(rows, BLOCK) @ FACTORS).astype(np.uint64) % PRIMES, BLOCK_SHIFT
    while len(hashes) > 1:
        if len(hashes) % 2:
            hashes = np.concatenate([np.zeros((1, 4), np.uint64), hashes])
        hashes, shift = (hashes[::2] * shift + hashes[1::2]) % PRIMES, shift * shift % PRIMES
    return hashes[0]


def join_hashes(left: np.ndarray, right: np.ndarray, right_bytes: int) -> np.ndarray:
    """The residues of two texts in a row, from those of each."""
    return (left * _power(right_bytes) + right) % PRIMES


def text_hash(text: bytes) -> np.ndarray:
    """Residues of a whole text, piece by piece."""
    state = _hash_piece(text[:PIECE])
    for at in range(PIECE, len(text), PIECE):
        piece = text[at : at + PIECE]
        state = join_hashes(state, _hash_piece(piece), len(piece))
    return state


def _fingerprints(fold: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, digests = [], [], []
            for text in batch.column("text").to_pylist():
                text = (text or b"").lower()
                sizes.append(len(text))
                hashes.append(text_hash(text))
                digests.append(hashlib.sha256(text).hexdigest())
            r = np.array(hashes, dtype=np.uint64).reshape(-1, 4)
            high, low = ((r[:, i] << np.uint64(31)) + r[:, i + 1] for i in (0, 2))
            if fold:
                sizes, high, low = [0] * len(sizes), high % np.uint64(fold), low * np.uint64(0)
            columns = [batch.column("row"), batch.column("at"), pa.array(sizes, pa.int64()),
                       pa.array(high.astype(np.int64)), pa.array(low.astype(np.int64)), pa.array(digests, pa.string())]
            yield pa.record_batch(columns, names=["row", "at", *PRINT, "text_sha256"])
    return run


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text in pieces, each with the fingerprint and its number."""
    for batch in batches:
        for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = (text or b"").lower()
            n = max(-(-len(text) // PIECE), 1)
            columns = [pa.array([v] * n, pa.int64()) for v in key]
            parts = [text[i * PIECE : (i + 1) * PIECE] for i in range(n)]
            yield pa.record_batch([*columns, pa.array(range(n), pa.int64()), pa.array(parts, pa.binary())],
                                  names=[*PRINT, "part", "bytes"])


def _differing(marked: DataFrame) -> DataFrame:
    """Fingerprints under which texts differ.

    The smallest and the largest piece of a place are kept while the pieces of all copies stream by; they are
    equal only if all are. Tasks do this for their own rows first, so that a large group of copies shrinks
    before anything is exchanged, and no text is held whole.
    """
    repeated = marked.groupBy(*PRINT).count().where("count > 1")
    texts = marked.join(repeated, PRINT, "left_semi").select(*PRINT, F.col("row.text").cast("binary").alias("text"))
    pieces = texts.mapInArrow(_pieces, "n_bytes long, high long, low long, part long, bytes binary")
    ends = pieces.groupBy(*PRINT, "part").agg(F.min("bytes").alias("first"), F.max("bytes").alias("last"))
    return ends.where("first != last").select(*PRINT).distinct()


def find_copies(docs: DataFrame, fold: int | None = None) -> DataFrame:
    """(row, keep_id, group_size, kept, text_sha256) for every row of ``docs``; ``row`` holds its columns.

    Texts are equal when they are identical after lower-casing A-Z only; null counts as empty. Of equal
    texts the row with the largest ``doc_id`` is kept, rows without an id last; of rows that share that id,
    one is. ``fold`` maps fingerprints to so few values that different texts share them, to exercise that case.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at"), F.col("text").cast("binary").alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, at long, n_bytes long, high long, low long, text_sha256 string"
    marked = staged(rows.mapInArrow(_fingerprints(fold), schema), "fingerprints")
    differing = staged(_differing(marked), "differing").withColumn("differs", F.lit(True))
    apart = F.when(F.col("differs"), F.col("text_sha256")).otherwise("")
    told = marked.join(differing, PRINT, "left").withColumn("apart", apart)
    group = [*PRINT, "apart"]
    newest = F.max(F.struct(F.col("row.doc_id").cast("long").alias("id"), "at"))
    groups = told.groupBy(*group).agg(F.count("*").alias("n"), newest.alias("keep")).where("n > 1")
    return told.join(groups, group, "left").select(
        "row",
        F.when(F.col("n").isNull(), F.col("row.doc_id").cast("long")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | (F.col("keep.at") == F.col("at"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact copies."""
    return find_copies(docs).where("kept").select("row.*")


def copies_report(docs: DataFrame) -> DataFrame:
    """Which row stays for every document, and how many are equal to it."""
    return find_copies(docs.select("doc_id", "text")).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
