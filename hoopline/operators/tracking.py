"""Player-tracking measures: distance, miles, time-weighted speed, touches, passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.facts import ratio

FEET_PER_MILE = 5280.0


def _tracking_aggs(per_side: bool):
    weighted = F.when(F.col("avg_speed").isNotNull(), F.col("avg_speed") * F.col("min"))
    weight = F.when(F.col("avg_speed").isNotNull(), F.col("min"))
    aggs = [
        F.count_distinct("game_id").alias("GP"),
        F.sum("min").alias("MIN"),
        F.sum("dist_feet").alias("DIST_FEET"),
        F.sum(weighted).alias("_sw"),
        F.sum(weight).alias("_w"),
        F.sum("touches").alias("TOUCHES"),
        F.sum("passes").alias("PASSES"),
    ]
    if per_side:
        aggs += [F.sum("dist_feet_off").alias("_off"), F.sum("dist_feet_def").alias("_def")]
    return aggs


def tracking_stats(tracking_lines: DataFrame) -> DataFrame:
    """Per (season, player, team): tracked distance and speed, speed weighted by minutes."""
    rows = tracking_lines.distinct()
    agg = rows.groupBy("season", "player_id", "team_id").agg(*_tracking_aggs(True))
    return agg.select(
        "season", "player_id", "team_id", "GP", "MIN", "DIST_FEET",
        (F.col("DIST_FEET") / FEET_PER_MILE).alias("DIST_MILES"),
        (F.col("_off") / FEET_PER_MILE).alias("DIST_MILES_OFF"),
        (F.col("_def") / FEET_PER_MILE).alias("DIST_MILES_DEF"),
        ratio("_sw", "_w").alias("AVG_SPEED"), "TOUCHES", "PASSES",
    )


def team_tracking_stats(tracking_lines: DataFrame) -> DataFrame:
    """Per (season, team): the same measures over all of the team's players."""
    rows = tracking_lines.distinct()
    agg = rows.groupBy("season", "team_id").agg(*_tracking_aggs(False))
    return agg.select(
        "season", "team_id", "GP", "MIN", "DIST_FEET", (F.col("DIST_FEET") / FEET_PER_MILE).alias("DIST_MILES"),
        ratio("_sw", "_w").alias("AVG_SPEED"), "TOUCHES", "PASSES",
    )
