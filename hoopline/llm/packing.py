"""Packing without padding: every document is cut into pieces whose lengths are powers of two.

A document of n tokens gives n // limit full sequences and one piece for every set bit of the rest.
Each piece is a training sequence of its own, so none crosses documents, and sequences of one length
form a bucket from which batches can be drawn without a single padding token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm.chunk_encoder import encoder, portions

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def piece_lengths(tokens: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The document and the length of every piece, in order: full sequences, then falling powers of two."""
    sizes = limit >> np.arange(limit.bit_length())
    counts = np.column_stack([tokens // limit, tokens[:, None] & sizes[1:] > 0]).astype(np.int64)
    return np.repeat(np.arange(len(tokens)), counts.sum(1)), np.repeat(np.tile(sizes, len(tokens)), counts.ravel())


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, limit: int = 2048) -> DataFrame:
    """One row per sequence: doc_id, start and length in the document, the document's tokens, its ids
    (little-endian unsigned 32-bit) and ``sequence_id``.

    Every document ends with ``end_id``; a null or empty text is that single token. Repeated rows are
    packed separately, a null doc_id stays null, an empty table gives no rows, and columns other than
    doc_id and text are ignored. ``limit`` must be a power of two. Rows are cut where they are read:
    nothing is shuffled, and ``sequence_id`` is unique, rising within a read partition.
    """
    if limit < 1 or limit & (limit - 1):
        raise ValueError("limit must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_file)
        for batch in portions(batches):
            n, ids = tokens.encode_all(batch["text"], end_id.to_bytes(4, "little"))
            document, length = piece_lengths(n, limit)
            ends = np.cumsum(length)
            start = ends - length - (np.cumsum(n) - n)[document]
            cuts = pa.py_buffer(np.append(0, 4 * ends))  # pieces lie one behind the other, as the ids do
            columns = [batch["doc_id"].take(pa.array(document)), pa.array(start), pa.array(length), pa.array(n[document])]
            pieces = pa.Array.from_buffers(pa.large_binary(), len(length), [None, cuts, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([*columns, pieces.cast(pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    pieces = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, from which batches of equal length are read."""
    pieces.write.partitionBy("length").parquet(path)
