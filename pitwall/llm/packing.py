"""Packing of documents into training sequences of a fixed length.

Best fit, longest document first: a document goes into the fullest sequence that still has room and
holds neither its source nor its duplicate cluster. Sequences are found by what room they have left
and carry bitmaps of their sources and clusters; the search goes on to the next fuller room until a
sequence is compatible.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import small_batches
from pitwall.llm.tokens import encoder

#: Documents packed against each other at a time; more only closes the last gaps a little better.
WINDOW_DOCS = 10_000
PIECES = "sequence_id long, slot int, doc_id long, doc_start long, n_tokens int, sequence_start int, source string"


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """Bin number of each piece (size, source bits, cluster bits), given longest first."""
    rooms: dict[int, list[int]] = defaultdict(list)
    open_rooms = 0
    sources: list[int] = []
    clusters: list[int] = []
    placed = []
    for size, source, cluster in pieces:
        room, chosen = size, -1
        while chosen < 0 and (left := open_rooms >> room):
            room += (left & -left).bit_length() - 1
            bins = rooms[room]
            chosen = next((i for i in range(len(bins) - 1, -1, -1) if not (sources[bins[i]] & source or clusters[bins[i]] & cluster)), -1)
            room += chosen < 0
        if chosen < 0:
            number, room = len(sources), capacity
            sources.append(0)
            clusters.append(0)
        else:
            number = bins.pop(chosen)
            if not bins:
                open_rooms &= ~(1 << room)
        sources[number] |= source
        clusters[number] |= cluster
        if room > size:
            rooms[room - size].append(number)
            open_rooms |= 1 << (room - size)
        placed.append(number)
    return placed


def _pack(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW_DOCS):
                ids, sizes, source_names, cluster_names = (c.to_pylist() for c in batch.slice(at, WINDOW_DOCS).columns)
                source_bit = {s: 1 << i for i, s in enumerate(sorted({s for s in source_names if s is not None}))}
                repeated = sorted(c for c, n in Counter(cluster_names).items() if n > 1 and c is not None)
                cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
                pieces = sorted(((min(capacity, size - start), i, start) for i, size in enumerate(sizes) for start in range(0, size, capacity)),
                                key=lambda p: (-p[0], p[1], p[2]))
                if not pieces:
                    continue
                bins = best_fit([(n, source_bit.get(source_names[i], 0), cluster_bit.get(cluster_names[i], 0)) for n, i, _ in pieces], capacity)
                filled, slots, out = Counter(), Counter(), []
                for number, (n, i, start) in zip(bins, pieces):
                    out.append((base + number, slots[number], ids[i], start, n, filled[number], source_names[i]))
                    filled[number] += n
                    slots[number] += 1
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=[p.split()[0] for p in PIECES.split(", ")])
                base += max(bins) + 1
    return run


def _lengths(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        width = coder.dtype.itemsize
        for batch in batches:
            sizes = [len(ids) // width + 1 for ids in coder.encode(batch.column(1).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *batch.columns[2:]], names=["id", "size", "source", "cluster"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, cluster: Column | None = None) -> DataFrame:
    """One row per piece of a document: its sequence, slot, place in both, and size in tokens.

    Every document counts one more token for its end, so a null or empty text still takes one. A
    document longer than ``capacity`` is continued in further sequences. Two documents share a
    sequence only if neither their source nor their ``cluster`` is the same; by default documents
    with equal texts are a cluster. A null source or cluster conflicts with nothing.
    """
    small_batches(docs.sparkSession)
    own = F.xxhash64("text") if cluster is None else cluster.cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"), F.col("source").cast("string").alias("source"), own.alias("cluster"))
    sizes = rows.mapInArrow(_lengths(tokenizer), "id long, size long, source string, cluster long")
    dealt = sizes.repartition(F.xxhash64("id", "cluster")).sortWithinPartitions("id", "cluster", "size")
    return dealt.mapInArrow(_pack(capacity), PIECES)
