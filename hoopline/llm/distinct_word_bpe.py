"""Byte-level BPE that encodes every distinct word of a corpus once.

Texts are split by the tokenizer's pattern. Within a block of documents each distinct word gets a
number; the words, not the texts, are shuffled so that all blocks' copies of a word meet, are encoded
once, and send their ids back to their blocks. There the documents are put together again from the
positions at which the numbers stood. Words travel packed by hash bucket, and a word counts once per
block however often it occurs, so no frequent word makes a large group. Decoding looks every id up in the
token-byte table, which is as large as the vocabulary and goes to every worker.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text after which a block of documents closes.
BLOCK_CHARS = 8_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and ranks; vocabulary-sized."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Numbers(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def pack_list(items: list[bytes]) -> bytes:
    lengths = np.fromiter(map(len, items), "<u4", len(items))
    return zlib.compress(len(items).to_bytes(4, "little") + lengths.tobytes() + b"".join(items), 1)


def unpack_list(packed: bytes) -> list[bytes]:
    data = zlib.decompress(packed)
    n = int.from_bytes(data[:4], "little")
    ends = (4 + 4 * n + np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64)).tolist()
    return [data[a:b] for a, b in zip([4 + 4 * n, *ends], ends)]


@dataclass
class Block:
    """Consecutive documents: their ids and numbers of words, all words as numbers in the order of the
    text, and for every bucket the distinct words it holds. Numbers follow the buckets."""

    name: str
    doc_ids: list[int | None]
    lengths: list[int]
    positions: np.ndarray
    buckets: dict[int, list[bytes]]


def blocks_of(batches: Iterator[pa.RecordBatch], pattern: str, n_buckets: int) -> Iterator[Block]:
    """Documents in blocks; names and contents depend only on the order of the rows read."""
    split, part, block = regex.compile(pattern), TaskContext.get().partitionId(), 0
    names, lengths, order, numbers, chars = [], [], [], Numbers(), 0

    def close() -> Block:
        words = [w.encode() for w in numbers]
        bucket = np.fromiter((zlib.crc32(w) % n_buckets for w in words), np.int64, len(words))
        by_bucket = np.argsort(bucket, kind="stable")
        place = np.empty(len(words), np.uint32)
        place[by_bucket] = np.arange(len(words), dtype=np.uint32)
        buckets: dict[int, list[bytes]] = {}
        for k in by_bucket.tolist():
            buckets.setdefault(int(bucket[k]), []).append(words[k])
        found = np.concatenate(order)
        return Block(f"{part}-{block}", names, lengths, place[found] if len(words) else found, buckets)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            found = split.findall(text)
            order.append(np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found)))
            names.append(doc_id)
            lengths.append(len(found))
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield close()
                block, names, lengths, order, numbers, chars = block + 1, [], [], [], Numbers(), 0
    if names:
        yield close()


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str) -> DataFrame:
    """One row per document: doc_id and its ids as little-endian unsigned 32-bit bytes.

    Ids are those of ranked byte merges within each match of ``pattern``, without special tokens. A null
    or empty text has no ids; repeated rows are encoded separately, a null doc_id stays null, an empty
    table gives no rows, and other columns are ignored. ``docs`` is read twice and must give its rows in
    one order, as a stored table does; a difference between the readings stops the job.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)  # bounded by the vocabulary
    n_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, pattern, n_buckets):
            packed = [pack_list(found) for found in block.buckets.values()]
            columns = [pa.array([block.name] * len(packed)), pa.array(list(block.buckets), pa.int32()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "words"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = tiktoken.Encoding("ranked", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        bucket, known = None, {}
        for batch in batches:
            out = []
            for now, packed in zip(batch["bucket"].to_pylist(), batch["words"]):
                if now != bucket:  # rows come bucket by bucket, and each word has one bucket
                    bucket, known = now, {}
                found = unpack_list(packed.as_py())
                for word in found:
                    if word not in known:
                        known[word] = np.array(merges.encode_ordinary(word.decode()), "<u4").tobytes()
                out.append(pack_list([known[word] for word in found]))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["bucket"], pa.array(out, pa.binary())], ["block", "bucket", "ids"])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, pattern, n_buckets):
            planes = block.positions.view(np.uint8).reshape(-1, 4).T.tobytes()  # like bytes together pack better
            n_words = sum(map(len, block.buckets.values()))
            row = [block.name, block.doc_ids, block.lengths, n_words, zlib.compress(planes, 1)]
            kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["block", "doc_ids", "lengths", "n_words", "positions"])

    def reassemble(left: pa.Table, right: pa.Table) -> pa.Table:
        names, lengths, n_words, packed = (left[c][0].as_py() for c in ("doc_ids", "lengths", "n_words", "positions"))
        found = [ids for part in right.sort_by("bucket")["ids"] for ids in unpack_list(part.as_py())]
        if len(found) != n_words:
            raise RuntimeError("the documents changed their order between two readings; store them first")
        planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
        order = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
        parts, at = [], 0
        for length in lengths:
            parts.append(b"".join(map(found.__getitem__, order[at : at + length].tolist())))
            at += length
        return pa.table({"doc_id": pa.array(names, pa.int64()), "ids": pa.array(parts, pa.binary())})

    vocabulary = rows.mapInArrow(words, "block string, bucket int, words binary")
    met = vocabulary.repartition("bucket").sortWithinPartitions("bucket")
    encoded = met.mapInArrow(encode_words, "block string, bucket int, ids binary")
    placed = rows.mapInArrow(positions, "block string, doc_ids array<bigint>, lengths array<bigint>, n_words int, positions binary")
    return placed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(reassemble, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``bytes``, the bytes its ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, np.frombuffer(ids.as_py(), "<u4").tolist())) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(look_up, "doc_id bigint, ids binary, bytes binary")
