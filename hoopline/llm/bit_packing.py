"""Token files with fixed-width ids: each id takes the fewest bits that hold the vocabulary.

A token table holds one row per block of whole documents. Its ``payload`` packs the block's ids bit
after bit; with ``start``, the block's place in its shard, and the documents' lengths beside it, any
run of ids is found by its position and unpacked with a few numpy operations, without reading what
lies before. Shards follow ascending doc_id, and so do blocks and documents within them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopline.llm.chunk_encoder import encoder, portions

BLOCKS = (
    "shard int, block int, start bigint, n_ids bigint, bits int, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, payload binary"
)
#: A block closes with the document that brings it to so many ids.
BLOCK_IDS = 1 << 18


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after the other, ``bits`` bits each, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    spread = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8), bitorder="little").tobytes()


def unpack_bits(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of a payload, reading only the bytes that hold them."""
    if not count:
        return np.empty(0, np.uint32)
    low, high = start * bits // 8, -(-(start + count) * bits // 8)
    part = np.frombuffer(payload[low:high] + bytes(8), np.uint8)
    at = np.arange(start, start + count, dtype=np.int64) * bits - 8 * low
    window = np.zeros(count, np.uint64)
    for k in range((bits + 14) // 8):
        window |= part[(at >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
    return (window >> (at & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, vocabulary: int) -> None:
    """Encode whole texts and store them under ``path`` in ascending doc_id order.

    Each document ends with ``end_id``; a null or empty text is that single id. Documents without a
    doc_id come first, repeated ids lie side by side, and an empty table stores no rows. Columns other
    than doc_id and text are ignored. ``vocabulary`` is the number of ids the tokenizer can give. Texts
    are range-partitioned by doc_id and encoded behind that exchange, so each is encoded once.
    """
    bits = max(1, (vocabulary - 1).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = encoder(tokenizer_file), end_id.to_bytes(4, "little")
        shard, start, block, names, parts = TaskContext.get().partitionId(), 0, 0, [], []

        def close() -> pa.RecordBatch:
            lengths = [len(p) // 4 for p in parts]
            payload = pack_bits(np.frombuffer(b"".join(parts), "<u4"), bits)
            row = [shard, block, start, sum(lengths), bits, names, lengths, payload]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
            kinds += [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            labels = ["shard", "block", "start", "n_ids", "bits", "doc_ids", "doc_lengths", "payload"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], labels)

        held = 0
        for batch in portions(batches):
            sizes, ids = tokens.encode_all(batch["text"], end)
            ends = 4 * np.cumsum(sizes)
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), (ends - 4 * sizes).tolist(), ends.tolist()):
                names.append(doc_id)
                parts.append(ids[a:b])
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield close()
                    start, block, names, parts, held = start + held, block + 1, [], [], 0
        if names:
            yield close()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``first_id``, the number of ids in all shards and blocks before each."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))  # one row per shard, so small enough to broadcast
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return blocks.join(F.broadcast(bases), "shard").withColumn("first_id", F.col("base") + F.col("start")).drop("base")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it) and its ids as
    little-endian unsigned 32-bit bytes."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, bits, names, lengths, payload = (batch[c][row].as_py() for c in columns)
                ids = unpack_bits(payload, bits, 0, sum(lengths)).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                parts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                arrays = [pa.array(names, pa.int64()), pa.array(first + starts, pa.int64()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "ids"])

    columns = ["first_id", "bits", "doc_ids", "doc_lengths", "payload"]
    blocks = read_blocks(spark, path).select(*columns)
    return blocks.mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")


def read_range(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of all stored ids, reading only the blocks that hold them."""
    end = start + count
    hit = read_blocks(spark, path).where((F.col("first_id") < end) & (F.col("first_id") + F.col("n_ids") > start))
    parts = []
    for row in hit.orderBy("first_id").toLocalIterator():
        low, high = max(start, row.first_id) - row.first_id, min(end, row.first_id + row.n_ids) - row.first_id
        parts.append(unpack_bits(row.payload, row.bits, low, high - low))
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)
