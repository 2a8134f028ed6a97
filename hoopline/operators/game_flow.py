"""What happens in the course of a game: possessions and the story of the score.

Both read a game's events in order, in windows over one game on the partitioning that removed repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from hoopline.functions.columns import elapsed_tenths
from hoopline.operators.plays import SHOT_KINDS, clean_plays, with_score

BALL_KINDS = [*SHOT_KINDS, "rebound", "turnover"]

def in_order() -> WindowSpec:
    return Window.partitionBy("game_id").orderBy("eventnum")


def possessions(plays: DataFrame) -> DataFrame:
    """One row per possession: an unbroken run of one team's shots, rebounds and turnovers within a period.

    A run starts where the team or the period differs from the ball event before; runs are numbered by a
    running count of these starts. Its time runs from the other team's last ball event, or the period's start.
    """
    ev = clean_plays(plays.select("season", "game_id", "eventnum", "period", "pctimestring", "team_id", "kind", "pts"))
    ev = ev.where(F.col("kind").isin(BALL_KINDS) & F.col("team_id").isNotNull())
    ev = ev.withColumn("at", elapsed_tenths("period", "pctimestring") / 10.0)
    before = F.lag(F.struct("team_id", "period", "kind", "at")).over(in_order())
    ev = ev.withColumn("before", before).withColumn("same_period", F.col("before.period").eqNullSafe(F.col("period")))
    starts = ~(F.col("same_period") & F.col("before.team_id").eqNullSafe(F.col("team_id")))
    ev = ev.withColumn("possession", F.sum(starts.cast("int")).over(in_order()))
    period_start = elapsed_tenths("period", F.when(F.col("period") <= 4, F.lit("12:00")).otherwise(F.lit("5:00"))) / 10.0
    opening = F.when(F.col("same_period"), F.struct(F.col("before.kind").alias("kind"), F.col("before.at").alias("at"))).otherwise(
        F.struct(F.lit("period_start").alias("kind"), period_start.alias("at")))
    runs = ev.withColumn("opening", opening).groupBy("game_id", "possession").agg(
        F.min("season").alias("season"), F.min("period").alias("period"), F.min("team_id").alias("team_id"),
        F.min("eventnum").alias("first_eventnum"), F.max("eventnum").alias("last_eventnum"), F.sum("pts").alias("pts"),
        F.min_by("opening", "eventnum").alias("opening"), F.max_by(F.struct("kind", "at"), "eventnum").alias("closing"),
    )
    return runs.select(
        "season", "game_id", F.col("possession").cast("int").alias("possession"), "period", "team_id", "first_eventnum", "last_eventnum",
        F.coalesce("pts", F.lit(0)).alias("pts"), (F.col("closing.at") - F.col("opening.at")).alias("seconds"),
        F.col("opening.kind").alias("began_after"), F.col("closing.kind").alias("ended_by"),
    )


def game_flow(plays: DataFrame) -> DataFrame:
    """Two rows per game, one for each side: points by period, largest lead, time in front, longest run,
    changes of the lead and ties.

    Margins are carried along the game's events. A side's scoring run is named by the number of points its
    opponent has by then, since that number stays the same as long as the opponent does not score.
    """
    ev = with_score(clean_plays(plays.select("season", "game_id", "eventnum", "period", "pctimestring", "team_id", "is_home", "pts")))
    at = elapsed_tenths("period", "pctimestring") / 10.0
    margin = F.col("home_score") - F.col("away_score")
    ev = ev.withColumn("margin", margin).withColumn("lasts", F.lead(at).over(in_order()) - at)
    ahead = F.when(margin != 0, F.signum("margin"))
    last_ahead = F.last(ahead, ignorenulls=True).over(in_order().rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("changes", F.coalesce((ahead != last_ahead).cast("int"), F.lit(0)))
    scored = F.col("is_home").isNotNull() & (F.col("pts") != 0)
    ev = ev.withColumn("ties", (scored & (margin == 0)).cast("int"))
    sides = ev.withColumn("side", F.explode(F.array(F.lit(True), F.lit(False))))
    sides = sides.withColumn("lead", F.when(F.col("side"), F.col("margin")).otherwise(-F.col("margin")))
    sides = sides.withColumn("own", F.when(F.col("is_home") == F.col("side"), F.col("pts")))
    sides = sides.withColumn("against", F.when(F.col("side"), F.col("away_score")).otherwise(F.col("home_score")))
    runs = sides.groupBy("game_id", "side", "against").agg(
        F.min("season").alias("season"), F.min(F.when(F.col("is_home") == F.col("side"), F.col("team_id"))).alias("team_id"),
        F.count_if(F.col("is_home") == F.col("side")).alias("events"), F.sum("own").alias("run"), F.max("lead").alias("lead"),
        F.sum(F.when(F.col("lead") > 0, F.col("lasts"))).alias("led"), F.sum("changes").alias("changes"), F.sum("ties").alias("ties"),
        *[F.sum(F.when(F.col("period") == q, F.col("own"))).alias(f"q{q}") for q in range(1, 5)],
        F.sum(F.when(F.col("period") >= 5, F.col("own"))).alias("ot"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    flow = runs.groupBy("game_id", "side").agg(
        F.min("season").alias("season"), F.min("team_id").alias("team_id"), F.sum("events").alias("events"),
        *[total(f"q{q}").alias(f"PTS_Q{q}") for q in range(1, 5)], total("ot").alias("PTS_OT"), total("run").alias("PTS"),
        F.greatest(F.max("lead"), F.lit(0)).cast("bigint").alias("LARGEST_LEAD"), F.coalesce(F.sum("led"), F.lit(0.0)).alias("SECONDS_LED"),
        F.coalesce(F.max("run"), F.lit(0)).cast("bigint").alias("LONGEST_RUN"), F.sum("changes").alias("LEAD_CHANGES"), F.sum("ties").alias("TIMES_TIED"),
    )
    columns = [c for c in flow.columns if c not in ("game_id", "side", "season", "team_id", "events")]
    return flow.where("events > 0").select("season", "game_id", F.col("side").alias("is_home"), "team_id", *columns)
