"""Near-duplicate documents by one-permutation MinHash.

One hash of every word shingle fills all signature bins; empty bins borrow from a bin chosen by a
hash of their own number (optimal densification). Bands of bins name buckets. Inside a bucket only
star edges are compared: every member against one centre, the member that shares most buckets with
others. Links are confirmed on full shingle sets. What is then left in different groups of one bucket is
settled pair by pair: bitmaps of the shingle sets rule out most pairs, never a similar one, and the
others are confirmed. Documents with equal shingle sets are one node
throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.staging import keyed, same_row, staged
from pitwall.llm.words import grouped, hash_texts, mix, windows

BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Largest share of documents just at the required similarity that may meet in no band.
MISSED = 1e-4
#: 64-bit words in the bitmap of a shingle set.
MARK_WORDS = 32


def _donors() -> np.ndarray:
    """For every bin the order in which it asks other bins for a value."""
    cell = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS)
    return np.argsort(mix(cell + np.uint64(1 << 32)), axis=1)


DONORS = _donors()
WEIGHTS = mix(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)


def band_width(percent: int) -> int:
    """Most bins a band that let no more than MISSED go unnoticed: 8 at 85 percent, 6 at 80."""
    missed = lambda width: (1 - (percent / 100) ** width) ** (BINS // width)
    return max((w for w in range(1, 17) if missed(w) <= MISSED), default=1)


def shingle_set(hashes: np.ndarray, n: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle, one without words none."""
    return np.unique(windows(hashes, min(n, len(hashes)))) if len(hashes) else hashes


def bands(shingles: np.ndarray, width: int) -> np.ndarray:
    """Bucket names of a sorted, non-empty shingle set, from ``width`` bins each."""
    bins = (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    signature, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    signature[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = DONORS[empty]
        signature[empty] = signature[order[np.arange(len(empty)), np.argmax(filled[order], axis=1)]]
    rows = mix(signature)[: BINS // width * width].reshape(-1, width)
    return mix((rows * WEIGHTS[:width]).sum(axis=1, dtype=np.uint64) + np.arange(len(rows), dtype=np.uint64))


def _sketch(shingle: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, fps, texts = batch.column(0), batch.column(1), batch.column(2).to_pylist()
            counts, nodes, buckets = [], [], []
            for i, j in grouped(texts):
                hashes, at = hash_texts(texts[i:j])
                for a, b in zip(at[:-1], at[1:]):
                    found = shingle_set(hashes[a:b], shingle)
                    counts.append(len(found))
                    nodes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                    buckets.append(bands(found, width).view(np.int64) if len(found) else None)
            yield pa.record_batch([ids, fps, pa.array(counts, pa.int64()), pa.array(nodes, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                                  names=["id", "fp", "n_shingles", "node", "bands"])
    return run


def _confirm(shingle: int, percent: int):
    """Keep pairs whose shingle sets overlap by at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, centre_set = None, None
        for batch in batches:
            a, b, left, right = (c.to_pylist() for c in batch.columns)
            linked = []
            for i, j in grouped(left):
                hashes, at = hash_texts(left[i:j])
                for k in range(i, j):
                    one = shingle_set(hashes[at[k - i] : at[k - i + 1]], shingle)
                    if b[k] != centre:
                        centre, centre_set = b[k], shingle_set(hash_texts([right[k]])[0], shingle)
                    shorter, longer = sorted((len(one), len(centre_set)))
                    if 100 * shorter < percent * longer:
                        linked.append(False)
                        continue
                    both = len(np.intersect1d(one, centre_set, assume_unique=True))
                    linked.append(100 * both >= percent * (shorter + longer - both))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])
    return run


def parities(shingles: np.ndarray) -> np.ndarray:
    """Bitmap of a shingle set: whether each cell holds an odd number of its hashes.

    Two bitmaps differ in at most as many bits as their sets differ in shingles.
    """
    cells = (shingles & np.uint64(64 * MARK_WORDS - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=64 * MARK_WORDS) & 1).view(np.int64)


def _marks(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, marks = batch.column(1).to_pylist(), [], []
            for i, j in grouped(texts):
                hashes, at = hash_texts(texts[i:j])
                for a, b in zip(at[:-1], at[1:]):
                    found = shingle_set(hashes[a:b], shingle)
                    sizes.append(len(found))
                    marks.append(parities(found))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.list_(pa.int64()))], names=["node", "size", "mark"])
    return run


def _placed(shared: DataFrame, labels: DataFrame | None) -> DataFrame:
    """(bucket, node, label) with the group of every member; a node without links is its own."""
    if labels is None:
        return shared.select("bucket", "node", F.col("node").alias("label"))
    return shared.join(labels, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("label"))


def _unsettled(shared: DataFrame, members: DataFrame, labels: DataFrame | None, shingle: int, percent: int) -> DataFrame:
    """All pairs (a, b) of different groups in one bucket, but for those whose bitmaps differ too much to be linked."""
    placed = _placed(shared, labels)
    groups = placed.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = groups.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    crowd = staged(placed.join(mixed.select("bucket", F.col("top.label").alias("largest")), "bucket"), "crowds")
    crowded = members.join(crowd.select("node").distinct(), "node", "left_semi")
    marks = staged(crowded.select("node", "text").mapInArrow(_marks(shingle), "node binary, size long, mark array<long>"), "marks")
    marked = crowd.join(marks, "node")
    # One of two groups is not the largest of the bucket, so members of that one need not meet each other.
    one = marked.where("label != largest").select("bucket", F.col("node").alias("a"), F.col("label").alias("a_label"), F.col("size").alias("a_size"), F.col("mark").alias("a_mark"))
    two = marked.select("bucket", F.col("node").alias("b"), F.col("label").alias("b_label"), F.col("size").alias("b_size"), F.col("mark").alias("b_mark"))
    apart = sum((F.bit_count(F.get("a_mark", F.lit(i)).bitwiseXOR(F.get("b_mark", F.lit(i)))) for i in range(MARK_WORDS)), F.lit(0))
    near = (100 + percent) * apart <= (100 - percent) * (F.col("a_size") + F.col("b_size"))
    return one.join(two, "bucket").where((F.col("a_label") != F.col("b_label")) & near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _centres(shared: DataFrame) -> DataFrame:
    """Star edges (a, b) of every bucket: each member and the one that shares most buckets with others."""
    degree = shared.groupBy("node").agg(F.sum("n").alias("degree"))
    ranked = shared.join(degree, "node")
    centre = ranked.groupBy("bucket").agg(F.max(F.struct("degree", "node")).alias("top")).select("bucket", F.col("top.node").alias("b"))
    return shared.join(centre, "bucket").where("node != b").select(F.col("node").alias("a"), "b").distinct()


def _compare(pairs: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(a, b, linked) for every pair, from whole texts."""
    one = members.select(F.col("node").alias("a"), F.col("text").alias("left"))
    two = members.select(F.col("node").alias("b"), F.col("text").alias("right"))
    texts = pairs.join(one, "a").join(two, "b").select("a", "b", "left", "right")
    return staged(texts.mapInArrow(_confirm(shingle, percent), "a binary, b binary, linked boolean"), "compared")


def _links(shared: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame | None:
    """Group labels (node, label) from confirmed links; None without any link.

    Two rounds, whatever the data: stars bring most of a group together, then pairs still apart in a
    bucket are settled.
    """
    stars = _compare(_centres(shared), members, shingle, percent)
    if stars.isEmpty():
        return None
    joined = stars.where("linked")
    labels = None if joined.isEmpty() else staged(components(joined), "labels")
    pairs = _unsettled(shared, members, labels, shingle, percent).join(stars.select("a", "b").union(stars.select("b", "a")), ["a", "b"], "left_anti")
    rest = _compare(pairs, members, shingle, percent).where("linked")
    return labels if rest.isEmpty() else staged(components(joined.union(rest)), "labels")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 85) -> DataFrame:
    """(id, fp, n_shingles, component_id) for every row of ``docs``.

    Documents are linked when their sets of ``shingle``-word runs (A-Z lower-cased) share at least
    ``percent`` in 100 of their union; ``component_id`` is the smallest id reachable over links.
    A null text or one without words is linked with nothing. Rows without an id take part and get
    the smallest id of their group, null if it has none.
    """
    texts = keyed(docs, row=False)
    sketches = staged(texts.mapInArrow(_sketch(shingle, band_width(percent)), "id long, fp long, n_shingles long, node binary, bands array<long>"), "sketches")
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min("id").alias("copy_id"), F.min(F.struct("id", "fp", "bands")).alias("one"))
    rows = nodes.select("node", F.explode("one.bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(rows.join(sizes, "bucket"), "buckets")
    chosen = nodes.join(shared.select("node").distinct(), "node", "left_semi").select("node", "one.id", "one.fp")
    members = staged(texts.join(chosen, same_row(texts, chosen)).select("node", "text"), "members")
    labels = _links(shared, members, shingle, percent)
    placed = nodes.select("node", "copy_id")
    if labels is not None:
        joined = placed.join(labels, "node", "left").select("node", "copy_id", F.coalesce("label", "node").alias("label"))
        smallest = joined.groupBy("label").agg(F.min("copy_id").alias("group_id"))
        placed = joined.join(smallest, "label").select("node", F.col("group_id").alias("copy_id"))
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("copy_id"))
    return sketches.drop("bands").join(placed, "node", "left").select("id", "fp", "n_shingles", component.alias("component_id"))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: size of its shingle set, its group, and whether it is the one that stays."""
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def one_of_each_group(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: one that has the group's smallest id.

    Rows that repeat an id and a text count as copies, also without an id. Different texts without an id
    all stay, unless their group holds one with an id.
    """
    whole = keyed(docs)
    found = near_duplicates(docs, percent=percent).where(F.col("id").eqNullSafe(F.col("component_id")))
    kept = staged(found.groupBy("id", "fp").agg(F.count("*").alias("n")), "kept")
    once, again = kept.where("n = 1"), kept.where("n > 1")
    repeated = whole.join(again, same_row(whole, again), "left_semi").dropDuplicates(["id", "fp"])
    return whole.join(once, same_row(whole, once), "left_semi").union(repeated).select("row.*")
