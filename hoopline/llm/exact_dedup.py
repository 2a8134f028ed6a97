"""Exact de-duplication that no frequent text can slow down.

Texts are reduced to digests. A Misra-Gries summary names the few digests that may be frequent; they
are counted exactly, and the winners, bounded in number, are broadcast so that their copies are
settled where they lie. Only the remaining digests, none of them frequent, are shuffled and grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.llm.staging import free_name, stored

#: Digests that make up more than this share of the rows are certain to be found as frequent.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of white space counts as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def frequent_digests(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """digest, keep_id and group_size of the digests above ``share`` of the rows; at most 1/share rows.

    The summary may name digests that are not frequent; the exact count removes them.
    """
    named = digests.stat.freqItems(["digest"], share).select(F.explode("digest_freqItems").alias("digest"))
    counts = digests.join(F.broadcast(named), "digest", "left_semi").groupBy("digest")
    sizes = counts.agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    rows = digests.agg(F.count("*").alias("rows"))
    return sizes.join(F.broadcast(rows), F.col("group_size") > share * F.col("rows")).drop("rows")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, group_size and kept.

    Of equal texts the smallest doc_id stays. Null and empty texts are equal to each other. Rows that
    repeat a doc_id count each for themselves and share its verdict; a null doc_id stays only if its
    whole group has none. An empty table gives no rows; other columns are ignored.
    """
    narrow = docs.select(F.col("doc_id"), text_digest(F.col("text")).alias("digest"))
    digests = stored(narrow, "digests")
    frequent = stored(frequent_digests(digests), "frequent-digests")
    settled = digests.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(frequent), "digest", "left_anti").select(
        "*", F.min("doc_id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size")
    )
    return settled.unionByName(rest).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns. Of rows that repeat both doc_id and text one stays.

    Rows without a doc_id cannot be named as copies of others and stay too. See ``copy_groups`` for the
    other rules.
    """
    return without_rows(docs, copy_groups(docs).where("not kept"), "digest", text_digest(F.col("text")))


def without_rows(docs: DataFrame, copies: DataFrame, digest: str, of_text: Column) -> DataFrame:
    """``docs`` without the rows whose doc_id and text ``copies`` names, and without repetitions of a row.

    ``digest`` is the column of ``copies`` that stands for the text, ``of_text`` the same for ``docs``. A
    doc_id alone does not name a row, since another text may bear it too.
    """
    mark = free_name(docs, "_text")
    named = copies.select("doc_id", F.col(digest).alias(mark)).distinct()
    left = docs.withColumn(mark, of_text).join(named.hint("merge"), ["doc_id", mark], "left_anti")
    # the join has brought equal rows together, in order, so counting them moves nothing
    seen = free_name(docs, "_seen")
    so_far = Window.partitionBy("doc_id", mark).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return left.withColumn(seen, F.count("*").over(so_far)).where(F.col(seen) == 1).select(*docs.columns)
