"""Token ids as length-delimited binary records.

A record is a frame: payload length (8 bytes), masked checksum of the length (4), payload, masked
checksum of the payload (4), all little-endian. The payload is one flag byte (1: the document has an
id), the document id (8 bytes, signed) and its token ids. An index file beside each record file holds
the 8-byte offset of every frame, so that readers can visit records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.files import checksum_mask, located
from pitwall.llm.staging import small_batches, staged
from pitwall.llm.tokens import encoder
from pitwall.session import scratch_path

HEAD, ID = "<QI", "<?q"
HEAD_BYTES, ID_BYTES = struct.calcsize(HEAD), struct.calcsize(ID)
#: Records that one reader row covers.
BLOCK_RECORDS = 2000
FILES = "file_no int, path string, width int, first long, records long, tokens long, size long"


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", checksum_mask(zlib.crc32(length))), payload, struct.pack("<I", checksum_mask(zlib.crc32(payload)))))


def unframe(data: bytes, at: int) -> bytes:
    """The payload of the frame at ``at``; raises if a checksum differs."""
    length, check = struct.unpack_from(HEAD, data, at)
    payload = data[at + HEAD_BYTES : at + HEAD_BYTES + length]
    (own,) = struct.unpack_from("<I", data, at + HEAD_BYTES + length)
    if check != checksum_mask(zlib.crc32(data[at : at + 8])) or own != checksum_mask(zlib.crc32(payload)):
        raise ValueError(f"damaged record at byte {at}")
    return payload


def _write(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        end, width = np.array([end_id], coder.dtype).tobytes(), coder.dtype.itemsize
        system, root = located(folder)
        system.create_dir(root)
        file_no = TaskContext.get().partitionId()
        # Every attempt writes files of its own; only those of the attempt that ends well are listed.
        name = f"tokens-{file_no:05d}-{uuid.uuid4().hex[:12]}"
        at, offsets, blocks = 0, [], []
        with system.open_output_stream(f"{root}/{name}.records") as out:
            for batch in batches:
                for doc, own in zip(batch.column(0).to_pylist(), coder.encode(batch.column(1).to_pylist())):
                    ids = own + end
                    if len(offsets) % BLOCK_RECORDS == 0:
                        blocks.append([at, 0, 0, 0])
                    record = frame(struct.pack(ID, doc is not None, doc or 0) + ids)
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                    blocks[-1][1] += 1
                    blocks[-1][2] += len(ids) // width
                    blocks[-1][3] += len(record)
        with system.open_output_stream(f"{root}/{name}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        if blocks:
            first, records, tokens, size = zip(*blocks)
            n = len(blocks)
            yield pa.record_batch([pa.array([file_no] * n, pa.int32()), pa.array([f"{folder}/{name}.records"] * n), pa.array([width] * n, pa.int32()),
                                   *(pa.array(x, pa.int64()) for x in (first, records, tokens, size))], names=[f.split()[0] for f in FILES.split(", ")])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write all documents in ascending order of id and return the list of blocks written.

    Each document's ids end with ``end_id``; a null text has only that. Documents without an id come
    first, and rows with equal ids are ordered by text.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    return staged(ordered.mapInArrow(_write(folder, tokenizer, end_id), FILES), "token-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            system, path = located(block["path"])
            with system.open_input_file(path) as source:
                source.seek(block["first"])
                data = source.read(block["size"])
            at, start, rows = 0, block["start"], []
            for _ in range(block["records"]):
                payload = unframe(data, at)
                at += HEAD_BYTES + len(payload) + 4
                known, doc = struct.unpack_from(ID, payload)
                ids = np.frombuffer(payload, f"<u{block['width']}", offset=ID_BYTES).astype("<u4")
                rows.append((doc if known else None, start, len(ids), zlib.crc32(ids.tobytes())))
                start += len(ids)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record; ``start`` counts the ids before it."""
    before = Window.orderBy("file_no", "first").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    tasks = max(1, blocks.count())
    return placed.repartition(tasks, "path", "first").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the documents to a new folder of token files and describe what they hold."""
    return read_token_files(write_token_files(docs, scratch_path(spark, "tokens"), tokenizer, end_id))
