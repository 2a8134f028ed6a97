"""Exact ranks within large groups without putting a group's rows in one task.

``rank()`` over a window partitioned by season sorts every row of a season
in a single task. Here a row's rank is 1 + the number of rows of its group
with a greater value, computed from counts:

1. rows are counted per distinct (group, value), with map-side combine;
2. distinct values are placed in coarse value buckets, and bucket totals are
   cumulated over the buckets of each group (a window over buckets only);
3. inside each (group, bucket) the counts of greater values are cumulated
   over that bucket's distinct values;
4. the rank is joined back to the rows on (group, value).

Equal values share a rank and the next rank skips, as ``rank()`` does; a
null value gets a null rank and takes no place, or, with ``nulls_last``,
ranks after every non-null value as a descending ``rank()`` would place it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_table(df: DataFrame, group: list[str], value: str, out: str, bucket_width: float,
               nulls_last: bool = False) -> DataFrame:
    """Ranks per (group, value): columns ``_k_<group>``, ``_k_value`` and ``out``.

    ``bucket_width`` sets how coarse the first cumulation is: each bucket
    covers that much of the value range. With ``nulls_last`` the table also
    holds a row with a null value carrying the rank after every non-null one.
    """
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_b", F.floor(v / F.lit(bucket_width)).cast("bigint"))
    buckets = counts.groupBy(*group, "_b").agg(F.sum("_n").alias("_bn"))
    higher_buckets = Window.partitionBy(*group).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    group_total = Window.partitionBy(*group)
    buckets = buckets.withColumn("_above", F.coalesce(F.sum("_bn").over(higher_buckets), F.lit(0)))
    buckets = buckets.withColumn("_total", F.sum("_bn").over(group_total))
    higher_values = Window.partitionBy(*group, "_b").orderBy(v.desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_within", F.coalesce(F.sum("_n").over(higher_values), F.lit(0)))
    joined = counts.join(buckets.select(*group, "_b", "_above", "_total"), [*group, "_b"])
    keys = [F.col(g).alias(f"_k_{g}") for g in group]
    ranks = joined.select(*keys, F.col(value).cast("double").alias("_k_value"),
                          (1 + F.col("_above") + F.col("_within")).cast("int").alias(out))
    if nulls_last:
        last = joined.groupBy(*group).agg((1 + F.max("_total")).cast("int").alias(out))
        ranks = ranks.unionByName(last.select(*keys, F.lit(None).cast("double").alias("_k_value"), out))
    return ranks


def join_rank(df: DataFrame, ranks: DataFrame, group: list[str], value: str) -> DataFrame:
    """Attach a rank table to ``df``; group keys and null values match null-safely."""
    on = [df[g].eqNullSafe(ranks[f"_k_{g}"]) for g in group] + [df[value].cast("double").eqNullSafe(ranks["_k_value"])]
    return df.join(ranks, on, "left").drop(*[f"_k_{g}" for g in group], "_k_value")


def with_rank(df: DataFrame, group: list[str], value: str, out: str, bucket_width: float,
              nulls_last: bool = False) -> DataFrame:
    """Add ``out``: the descending rank of ``value`` within ``group`` (ties share the best rank)."""
    return join_rank(df, rank_table(df, group, value, out, bucket_width, nulls_last), group, value)
