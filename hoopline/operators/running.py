"""Running totals and previous-row lookups whose windows stay bounded.

A window partitioned by team (or by a pair of teams) would put all of a hot
key's rows into one task; one touring team plays in a fifth of all games, so
such a partition grows with the data. These helpers first collapse rows to
one per (key, day), run the ordered window over days (at most a few hundred
per season), then resolve ties inside a day with a window partitioned by
(key, day), which holds only the games of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_sums(df: DataFrame, keys: list[str], day: str, tie: str, values: list[str], inclusive: bool = True,
                 prefix: str = "run_", descending: bool = False) -> DataFrame:
    """Add ``prefix + v``: the sum of ``v`` over rows of the same keys ordered by (day, tie).

    ``inclusive`` counts the row itself; otherwise only strictly earlier rows.
    ``descending`` walks from the latest (day, tie) backwards. Rows with
    equal (day, tie) are ordered arbitrarily among themselves.
    """
    order = (lambda c: F.col(c).desc()) if descending else (lambda c: F.col(c).asc())
    daily = df.groupBy(*keys, day).agg(*[F.sum(v).alias(f"_d_{v}") for v in values])
    before_day = Window.partitionBy(*keys).orderBy(order(day)).rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(
        *keys, day, *[F.coalesce(F.sum(f"_d_{v}").over(before_day), F.lit(0)).alias(f"_b_{v}") for v in values]
    )
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, day).orderBy(order(tie)).rowsBetween(Window.unboundedPreceding, end)
    out = df.join(daily, [*keys, day], "left")
    for v in values:
        out = out.withColumn(prefix + v, F.col(f"_b_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0)))
    return out.drop(*[f"_b_{v}" for v in values])


def previous_row(df: DataFrame, keys: list[str], day: str, tie: str, carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for the latest earlier row of the same keys, ordered by (day, tie).

    An earlier row on the same day wins; otherwise the last row of the
    latest earlier day that has rows.
    """
    within = Window.partitionBy(*keys, day).orderBy(tie)
    fields = list(dict.fromkeys(carry + [tie]))
    out = df
    for c in fields:
        out = out.withColumn(f"_same_{c}", F.lag(c).over(within))
    # The last row of each day, then the previous day's last row per key.
    last_of_day = df.groupBy(*keys, day).agg(F.max_by(F.struct(*[F.col(c) for c in fields]), F.col(tie)).alias("_last"))
    days = Window.partitionBy(*keys).orderBy(day)
    last_of_day = last_of_day.select(*keys, day, F.lag("_last").over(days).alias("_prev_day_last"))
    out = out.join(last_of_day, [*keys, day], "left")
    has_same = F.col(f"_same_{tie}").isNotNull()
    for c in carry:
        out = out.withColumn(prefix + c, F.when(has_same, F.col(f"_same_{c}")).otherwise(F.col(f"_prev_day_last.{c}")))
    return out.drop(*[f"_same_{c}" for c in fields], "_prev_day_last")


def latest_before(rows: DataFrame, time: str, states: DataFrame, since: str, keys: list[str]) -> DataFrame:
    """For every distinct (``keys``, ``time``) of ``rows`` the latest of ``states`` with ``since`` on or before it.

    An as-of join without a range condition: both sides are laid along the time of their key and the last
    state is carried forward. Times count once each, so a busy key brings its days, never its rows; join the
    result back on the keys and ``time``. Times without an earlier state have none in the result.
    """
    values = [c for c in states.columns if c not in (*keys, since)]
    asked = rows.select(*keys, F.col(time).alias("_at"), F.lit(None).alias("_state")).distinct()
    known = states.select(*keys, F.col(since).alias("_at"), F.struct(*values).alias("_state"))
    along = Window.partitionBy(*keys).orderBy("_at", F.col("_state").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = known.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)))
    carried = both.withColumn("_state", F.last("_state", ignorenulls=True).over(along)).where(F.col("_asked") & F.col("_state").isNotNull())
    return carried.select(*keys, F.col("_at").alias(time), "_state.*")
