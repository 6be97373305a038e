"""Removal of lines that repeat across documents.

Line hashes are range-partitioned by (hash, document) and sorted by position inside each
partition, so one pass over the sorted rows sees a line's documents in order. Because the range
includes the document, a line found everywhere spreads over many partitions; each partition
reports how many documents its first and last line have there, and those few counts settle lines
that cross a border. The result is a compressed bitmap of kept lines per document; texts never
take part in the sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import keyed, same_row, staged

SPACE = b" \t\n\r\x0b\x0c"
LINES = "h1 long, h2 long, id long, fp long, pos int, n_lines int"
VERDICTS = LINES + ", kind string, docs long, task int"


def _line_hashes(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, fps, texts = (batch.column(i).to_pylist() for i in range(3))
            digests, rows = [], []
            for doc, fp, text in zip(ids, fps, texts):
                lines = (text or b"").split(b"\n")
                for pos, line in enumerate(lines):
                    key = line.strip(SPACE).lower()
                    if key and (min_chars <= 1 or len(key.decode("utf-8", "replace")) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        rows.append((doc, fp, pos, len(lines)))
            if rows:
                halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                doc, fp, pos, n = zip(*rows)
                yield pa.record_batch(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(doc, pa.int64()), pa.array(fp, pa.int64()),
                     pa.array(pos, pa.int32()), pa.array(n, pa.int32())], names=["h1", "h2", "id", "fp", "pos", "n_lines"])
    return run


def _find_repeats(min_docs: int, keep_first: bool):
    """One pass over rows sorted by line, document and position.

    Yields 'drop' rows, 'ask' rows that need the counts of neighbouring partitions, and a 'count'
    row for the first and last line of the partition. At most ``min_docs`` documents' rows of one
    line are held back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        out: list[tuple] = []
        line, doc, docs, held, first_line, any_line = None, None, 0, [], True, False

        def close(last: bool) -> None:
            if any_line and (first_line or last):
                out.append((*line, None, None, None, None, "count", docs, task))
                out.extend((*line, *row, "ask", lead, task) for lead, row in held)

        def flush() -> Iterator[pa.RecordBatch]:
            if out:
                columns = list(zip(*out))
                out.clear()
                types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.string(), pa.int64(), pa.int32()]
                names = ["h1", "h2", "id", "fp", "pos", "n_lines", "kind", "docs", "task"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            for h1, h2, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (h1, h2) != line:
                    close(last=False)
                    first_line = not any_line
                    line, doc, docs, held, any_line = (h1, h2), None, 0, [], True
                lead = docs == 0
                if docs == 0 or (row[0], row[1]) != doc:
                    doc, docs = (row[0], row[1]), docs + 1
                # A partition's first line may have begun in an earlier partition, so even its
                # first row may be a repeat; any other line's first row is the first occurrence.
                if lead and keep_first and not first_line:
                    continue
                if lead and keep_first:
                    held.append((1, row))
                elif docs < min_docs:
                    held.append((0, row))
                else:
                    ready = [r for mark, r in held if not mark]
                    held = [h for h in held if h[0]]
                    out.extend((*line, *r, "drop", None, task) for r in (*ready, row))
            yield from flush()
        close(last=True)
        yield from flush()
    return run


def _pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, fps, n_lines, dropped = batch.columns
        bitmaps = []
        for n, gone in zip(n_lines.to_pylist(), dropped.to_pylist()):
            keep = np.ones(n, dtype=bool)
            keep[gone] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.record_batch([ids, fps, n_lines, pa.array(bitmaps, pa.binary())], names=["id", "fp", "n_lines", "keep_bits"])


def unpack_bitmap(bits: bytes | None, n_lines: int) -> np.ndarray:
    """The kept lines of a document as booleans; no bitmap means that every line stays."""
    if bits is None:
        return np.ones(n_lines, dtype=bool)
    return np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=n_lines).astype(bool)


def line_keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """(id, fp, n_lines, keep_bits) for every document that loses a line.

    A line is compared without surrounding white space and with A-Z lower-cased. Lines found in at
    least ``min_docs`` documents are dropped, everywhere or, with ``keep_first``, everywhere but at
    their first occurrence. Lines of fewer than ``min_chars`` characters always stay. Rows equal in
    id and text count as one document; a null or empty text is one empty line.
    """
    lines = keyed(docs, row=False).mapInArrow(_line_hashes(min_chars), LINES)
    order = ["h1", "h2", "id", "fp"]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order, "pos")
    found = staged(ranged.mapInArrow(_find_repeats(min_docs, keep_first), VERDICTS), "line-repeats")
    border = found.where("kind = 'count'").groupBy("h1", "h2").agg(F.sum("docs").alias("total"), F.min("task").alias("opens"))
    # docs marks an 'ask' row that leads its partition; where the line opens, that row is kept.
    asked = (found.where("kind = 'ask'").join(border, ["h1", "h2"])
             .where((F.col("total") >= min_docs) & ((F.col("docs") == 0) | (F.col("task") > F.col("opens")))))
    drops = found.where("kind = 'drop'").select("id", "fp", "pos", "n_lines").union(asked.select("id", "fp", "pos", "n_lines"))
    grouped = drops.groupBy("id", "fp").agg(F.max("n_lines").alias("n_lines"), F.collect_set("pos").alias("dropped"))
    return grouped.mapInArrow(_pack_bitmaps, "id long, fp long, n_lines int, keep_bits binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, texts, bitmaps = batch.columns
        n_lines, n_dropped, kept = [], [], []
        for text, bits in zip(texts.to_pylist(), bitmaps.to_pylist()):
            lines = (text or b"").split(b"\n")
            n_lines.append(len(lines))
            if bits is None:
                n_dropped.append(0)
                kept.append(text)
            else:
                keep = unpack_bitmap(bits, len(lines))
                n_dropped.append(int((~keep).sum()))
                kept.append(b"\n".join(line for line, stays in zip(lines, keep) if stays))
        yield pa.record_batch([rows, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary())],
                              names=["row", "n_lines", "n_dropped", "kept"])


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """(row, n_lines, n_dropped, kept_text) for every row of ``docs``; ``row`` holds its columns.

    Takes the options of :func:`line_keep_bitmaps`. Where nothing is dropped the text is returned
    as it was, null included; a document that loses every line keeps an empty text.
    """
    whole = keyed(docs)
    bitmaps = line_keep_bitmaps(docs, **options)
    joined = whole.join(bitmaps, same_row(whole, bitmaps), "left").select(whole["row"], whole["text"], bitmaps["keep_bits"])
    schema = f"row {joined.schema['row'].dataType.simpleString()}, n_lines long, n_dropped long, kept binary"
    return joined.mapInArrow(_apply, schema).select("row", "n_lines", "n_dropped", F.col("kept").cast("string").alias("kept_text"))


def repeated_line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of what stays."""
    slim = docs.select("doc_id", "text")
    kept = F.coalesce("kept_text", F.lit(""))
    return drop_repeated_lines(slim).select("row.doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))
