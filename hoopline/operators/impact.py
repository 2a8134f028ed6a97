"""Player impact: a penalised regression of the score margin on the ten players on court."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopline.functions.columns import elapsed_tenths
from hoopline.operators.facts import regular_season
from hoopline.operators.plays import clean_plays, on_court_stints
from hoopline.operators.tasks import task_count

PENALTY = 2000.0
#: The place of the home edge among the players; no player has it.
HOME = -1


def pieces(plays: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Regular-season games cut wherever either team's five change: season, minutes, margin and both fives.

    Each team's stints meet the events at which they start. Along the game the latest five of each side and
    the margin so far are carried, and a piece ends where the next one starts.
    """
    ev = regular_season(clean_plays(plays.select("season", "game_id", "eventnum", "period", "pctimestring", "team_id", "is_home", "pts")))
    game = Window.partitionBy("game_id")
    order = game.orderBy("eventnum")
    ev = ev.withColumn("home_team", F.min(F.when(F.col("is_home"), F.col("team_id"))).over(game))
    points = F.when(F.col("team_id") == F.col("home_team"), F.col("pts")).when(F.col("team_id").isNotNull(), -F.col("pts")).otherwise(0)
    ev = ev.withColumn("margin", F.sum(points).over(order)).withColumn("at", elapsed_tenths("period", "pctimestring") / 10.0)

    stints = on_court_stints(plays, box_scores, regular_only=True)
    starts = stints.groupBy("game_id", F.col("start_event").alias("eventnum")).agg(F.collect_list(F.struct("team_id", "players")).alias("fives"))
    last = ev.groupBy("game_id").agg(F.max("eventnum").alias("eventnum")).withColumn("fives", F.array().cast(starts.schema["fives"].dataType))
    marks = starts.unionByName(last).groupBy("game_id", "eventnum").agg(F.flatten(F.collect_list("fives")).alias("fives"))
    # Dealt by rows again for the join, whose tasks would otherwise be sized by compressed bytes.
    cut = ev.repartition(task_count(plays), "game_id", "eventnum").join(marks, ["game_id", "eventnum"])
    five = lambda home: F.get(F.filter("fives", lambda f: (f["team_id"] == F.col("home_team")) == F.lit(home)), F.lit(0))["players"]
    latest = lambda home: F.last(five(home), ignorenulls=True).over(order)
    cut = cut.select(
        "season", latest(True).alias("home"), latest(False).alias("away"),
        ((F.lead("at").over(order) - F.col("at")) / 60).alias("minutes"), (F.lead("margin").over(order) - F.col("margin")).alias("margin"),
    )
    return cut.where("minutes > 0 and home is not null and away is not null")


def solve(sums: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from the sums of its equations, by preconditioned conjugate gradients.

    A row holds ``weight``, the minutes that players ``a`` <= ``b`` shared (negative for opponents), and for a
    player with itself also ``goal``, 48 times the margin while on court.
    """
    names, places = np.unique(np.concatenate([sums["a"], sums["b"]]), return_inverse=True)
    a, b = places[: len(sums)], places[len(sums) :]
    weight, n, own = sums["weight"].to_numpy(), len(names), a == b
    minutes = np.bincount(a[own], weight[own], n)
    goal = np.bincount(a[own], sums["goal"].to_numpy()[own], n)
    penalty = np.where(names == HOME, 0.0, PENALTY)
    a, b, weight = a[~own], b[~own], weight[~own]
    times = lambda x: (minutes + penalty) * x + np.bincount(a, weight * x[b], n) + np.bincount(b, weight * x[a], n)
    rating, rest = np.zeros(n), goal
    scaled = rest / (minutes + penalty)
    step = scaled
    while np.abs(scaled).max() > 1e-9:
        along = times(step)
        size = rest @ scaled / (step @ along)
        rating, new = rating + size * step, rest - size * along
        fresh = new / (minutes + penalty)
        step = fresh + step * (new @ fresh) / (rest @ scaled)
        rest, scaled = new, fresh
    found = pd.DataFrame({"season": sums["season"].iloc[0], "player_id": names, "MIN": minutes, "RATING": rating})
    return found[names != HOME]


def player_impact(plays: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Per (season, player): minutes and RATING, the effect on the margin in points per 48 minutes.

    Every piece adds its minutes to the equations of all pairs of its ten players and the home edge. Spark
    adds these up; a task then solves a season from one row for each pair of players who met, so it never
    sees the pieces, and its input stops growing once everyone has met.
    """
    sided = lambda c, sign: F.transform(c, lambda p: F.struct(p.cast("bigint").alias("id"), F.lit(sign).alias("sign")))
    edge = F.array(F.struct(F.lit(HOME).cast("bigint").alias("id"), F.lit(1.0).alias("sign")))
    cut = pieces(plays, box_scores).select("season", "minutes", "margin", F.concat(edge, sided("home", 1.0), sided("away", -1.0)).alias("on"))
    pairs = cut.select("season", "minutes", "margin", "on", F.explode("on").alias("x")).select("season", "minutes", "margin", "x", F.explode("on").alias("y"))
    pairs = pairs.where("x.id <= y.id").groupBy("season", F.col("x.id").alias("a"), F.col("y.id").alias("b")).agg(
        F.sum(F.col("minutes") * F.col("x.sign") * F.col("y.sign")).alias("weight"), F.sum(48.0 * F.col("margin") * F.col("x.sign")).alias("goal"))
    return pairs.groupBy("season").applyInPandas(solve, "season string, player_id bigint, MIN double, RATING double")
