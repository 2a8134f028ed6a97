"""Token totals by source, language and tokenizer version, kept current by signed changes.

Totals are never recounted. A batch brings inserted, deleted and recounted documents as signed rows,
which are summed and appended to the totals table under the batch's name. A batch that is committed
again, after a lost answer or a restart, is recognised by that name and counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.chunk_encoder import encoder, portions

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "batch string, attempt string, source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """One row per document: doc_id, source, lang, tokenizer (``version``) and n_tokens of its whole text.

    A null or empty text has none; null sources and languages stay null, repeated rows are counted
    separately, an empty table gives no rows, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_file)
        for batch in portions(batches):
            counts = pa.array(tokens.encode_all(batch["text"])[0])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], batch["lang"], counts], ["doc_id", "source", "lang", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint"), *[F.col(c).cast("string") for c in ("source", "lang", "text")])
    counted = rows.mapInArrow(count, "doc_id bigint, source string, lang string, n_tokens bigint")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens")


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Rows of ``count_tokens`` with a sign: 1 for inserted, -1 for deleted documents.

    A document that was revised or recounted is deleted with its old row and inserted with its new one.
    """
    sides = [df.select(*KEYS, "n_tokens", F.lit(sign).alias("sign")) for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


def commit(changes: DataFrame, path: str, batch: str) -> None:
    """Add a batch of signed changes to the totals under ``path``.

    The batch's sums are one file, which appears whole or not at all. Nothing is overwritten: of several
    commits of one batch the first in the order of their names counts.
    """
    sums = changes.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
    named = sums.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *KEYS, "documents", "tokens")
    named.repartition(1).write.mode("append").parquet(path)


def totals(spark: SparkSession, path: str) -> DataFrame:
    """source, lang, tokenizer, documents and tokens over all batches; groups that have emptied are left out."""
    rows = spark.read.schema(TOTALS).parquet(path)
    counted = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = rows.join(counted, ["batch", "attempt"], "left_semi").groupBy(*KEYS)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
