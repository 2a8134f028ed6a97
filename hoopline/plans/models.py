"""Rating and prediction jobs: simple rating system, pre-game and in-game win models.

* SRS: games are reduced with Spark to per-season team totals and per-pair
  meeting counts, which form the normal equations of the least-squares fit.
  Each season's system (teams x teams, bounded by the number of teams, not by
  games) is solved exactly in one grouped pandas task.
* Pre-game model: features known before tip-off (record, mean margin and
  rest to date) from bounded running windows; Spark ML logistic regression.
* In-game model: logistic regression on score margin and time left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.columns import clock_seconds, elapsed_tenths
from hoopline.operators.facts import scored_games
from hoopline.operators.plays import clean_plays, with_score
from hoopline.operators.running import previous_row, running_sums
from hoopline.sources.tables import load

SRS_SCHEMA = "season string, team_id bigint, SRS double"


def _season_solver():
    """The grouped-pandas solver, built as a closure so it ships to Python workers by value."""

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        """Minimum-norm least-squares ratings of one season from its normal equations.

        Rows of kind 'team' carry (team_id, games, margin_sum); rows of kind
        'pair' carry (team_id, opp_id, games). The minimum-norm solution of
        the singular Laplacian system sums to zero on every connected group.
        """
        teams = pdf[pdf["kind"] == "team"]
        ids = np.sort(teams["team_id"].to_numpy())
        index = {t: i for i, t in enumerate(ids)}
        n = len(ids)
        lap = np.zeros((n, n))
        rhs = np.zeros(n)
        for t, g, m in teams[["team_id", "games", "margin_sum"]].itertuples(index=False):
            lap[index[t], index[t]] += g
            rhs[index[t]] += m
        pairs = pdf[pdf["kind"] == "pair"]
        for a, b, g in pairs[["team_id", "opp_id", "games"]].itertuples(index=False):
            lap[index[a], index[b]] -= g
        ratings = np.linalg.pinv(lap, rcond=1e-12) @ rhs if n else np.zeros(0)
        return pd.DataFrame({"season": pdf["season"].iloc[0], "team_id": ids, "SRS": ratings})

    return solve


def srs_ratings(team_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Per (season, team): GP, MOV, SOS and SRS over regular-season games with both scores."""
    reg = team_games.where(F.col("season_type") == "Regular Season")
    g = scored_games(reg, box_scores).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & F.col("home_pts").isNotNull() & F.col("away_pts").isNotNull())
    margin = (F.col("home_pts") - F.col("away_pts")).cast("double")
    sides = g.select("season", F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opp_id"),
                     margin.alias("m")).unionByName(
        g.select("season", F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opp_id"),
                 (-margin).alias("m")))
    team_rows = sides.groupBy("season", "team_id").agg(F.count(F.lit(1)).cast("double").alias("games"),
                                                       F.sum("m").alias("margin_sum"))
    pair_rows = sides.groupBy("season", "team_id", "opp_id").agg(F.count(F.lit(1)).cast("double").alias("games"))
    system = team_rows.select("season", F.lit("team").alias("kind"), "team_id", F.lit(None).cast("bigint").alias("opp_id"),
                              "games", "margin_sum").unionByName(
        pair_rows.select("season", F.lit("pair").alias("kind"), "team_id", "opp_id", "games",
                         F.lit(None).cast("double").alias("margin_sum")))
    ratings = system.groupBy("season").applyInPandas(_season_solver(), SRS_SCHEMA)
    opp = ratings.select(F.col("season").alias("_s"), F.col("team_id").alias("_o"), F.col("SRS").alias("_opp_srs"))
    sos = sides.join(opp, (F.col("season") == F.col("_s")) & (F.col("opp_id") == F.col("_o")), "left").groupBy(
        "season", "team_id").agg(F.count(F.lit(1)).alias("GP"), F.avg("m").alias("MOV"), F.avg("_opp_srs").alias("SOS"))
    return sos.join(ratings, ["season", "team_id"], "left").select("season", "team_id", "GP", "MOV", "SOS", "SRS")


def team_ratings_srs(spark: SparkSession, root: str) -> DataFrame:
    return srs_ratings(load(spark, root, "team_games"), load(spark, root, "box_scores"))


# ---------------------------------------------------------------- pre-game model

PREDICT_SEASON = "2024-25"


def pregame_features(team_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """One row per regular-season game with both sides: each side's record, margin and rest before it."""
    reg = team_games.where(F.col("season_type") == "Regular Season").distinct()
    games = scored_games(reg, box_scores).where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    margin = F.col("home_pts") - F.col("away_pts")
    sides = games.select("season", "game_id", "game_date", F.col("home_team_id").alias("team_id"), margin.alias("m"),
                         F.lit(True).alias("home")).unionByName(
        games.select("season", "game_id", "game_date", F.col("away_team_id").alias("team_id"), (-margin).alias("m"),
                     F.lit(False).alias("home")))
    wl = reg.select(F.col("game_id").alias("_g"), F.col("team_id").alias("_t"), "wl").groupBy("_g", "_t").agg(
        F.max("wl").alias("wl"))
    sides = sides.join(wl, (F.col("game_id") == F.col("_g")) & (F.col("team_id") == F.col("_t")), "left")
    sides = sides.select(
        "season", "game_id", "game_date", "team_id", "home", "wl",
        (F.col("wl") == "W").cast("int").alias("_w"), (F.col("wl") == "L").cast("int").alias("_l"),
        F.coalesce(F.col("m"), F.lit(0)).cast("double").alias("_m"), F.col("m").isNotNull().cast("int").alias("_mn"),
    ).fillna(0, ["_w", "_l"])
    run = running_sums(sides, ["season", "team_id"], "game_date", "game_id", ["_w", "_l", "_m", "_mn"], inclusive=False)
    run = previous_row(run, ["season", "team_id"], "game_date", "game_id", ["game_date"], prefix="prev_")
    rest = F.greatest(F.datediff("game_date", "prev_game_date") - 1, F.lit(0))
    feats = run.select(
        "game_id", "home", "wl",
        F.col("run__w").cast("double").alias("w"), F.col("run__l").cast("double").alias("l"),
        F.coalesce(F.try_divide("run__m", "run__mn"), F.lit(0.0)).alias("mov"),
        F.coalesce(rest, F.lit(3)).cast("double").alias("rest"),
    )
    home = feats.where("home").select("game_id", *[F.col(c).alias(f"h_{c}") for c in ["w", "l", "mov", "rest", "wl"]])
    away = feats.where(~F.col("home")).select("game_id", *[F.col(c).alias(f"a_{c}") for c in ["w", "l", "mov", "rest"]])
    out = games.select("game_id", "season").join(home, "game_id").join(away, "game_id")
    for side in ("h", "a"):
        out = out.withColumn(f"{side}_pct", (F.col(f"{side}_w") + 1) / (F.col(f"{side}_w") + F.col(f"{side}_l") + 2))
    out = out.withColumn("label", F.when(F.col("h_wl") == "W", 1.0).when(F.col("h_wl") == "L", 0.0))
    return out.withColumn("d_pct", F.col("h_pct") - F.col("a_pct")).withColumn(
        "d_mov", F.col("h_mov") - F.col("a_mov")).withColumn("d_rest", F.col("h_rest") - F.col("a_rest"))


PREGAME_FEATURES = ["d_pct", "d_mov", "d_rest", "h_pct", "a_pct"]


def home_win_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that the home team wins each labelled game of the latest season, from pre-game facts."""
    feats = pregame_features(load(spark, root, "team_games"), load(spark, root, "box_scores")).where(
        F.col("label").isNotNull())
    assembler = VectorAssembler(inputCols=PREGAME_FEATURES, outputCol="features")
    data = assembler.transform(feats)
    train = data.where(F.col("season") < PREDICT_SEASON)
    test = data.where(F.col("season") == PREDICT_SEASON)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0,
                               standardization=True, maxIter=100).fit(train)
    pred = model.transform(test)
    return pred.select("game_id", "season", vector_to_array("probability")[1].alias("p_home_win"))


# ---------------------------------------------------------------- in-game model

GAME_SECONDS = 48 * 60


def ingame_features(plays: DataFrame) -> DataFrame:
    ev = with_score(clean_plays(plays.select("season", "game_id", "eventnum", "period", "pctimestring", "is_home", "pts")))
    elapsed = elapsed_tenths("period", "pctimestring") / 10.0
    left = F.greatest(F.lit(GAME_SECONDS) - elapsed, F.lit(0.0))
    ev = ev.withColumn("seconds_left", F.when(F.col("period") <= 4, left).otherwise(clock_seconds("pctimestring").cast("double")))
    ev = ev.withColumn("margin", (F.col("home_score") - F.col("away_score")).cast("double"))
    final = ev.groupBy("game_id").agg(F.max_by("margin", "eventnum").alias("final_margin"))
    ev = ev.join(final, "game_id")
    ev = ev.withColumn("label", F.when(F.col("final_margin") > 0, 1.0).when(F.col("final_margin") < 0, 0.0))
    ev = ev.withColumn("scaled_margin", F.col("margin") / F.sqrt(F.col("seconds_left") + 1.0))
    return ev


def win_probability(spark: SparkSession, root: str) -> DataFrame:
    """Home win probability after every play, from margin and time left (logistic model).

    Trained on finished games of the seasons before the latest one; every
    event of every game is scored. Without an earlier season there is nothing
    to learn from and the probabilities are null.
    """
    ev = ingame_features(load(spark, root, "plays"))
    assembler = VectorAssembler(inputCols=["margin", "scaled_margin", "seconds_left"], outputCol="features")
    data = assembler.transform(ev)
    latest = load(spark, root, "plays").agg(F.max("season")).first()[0]
    train = data.where(F.col("label").isNotNull() & (F.col("season") < latest))
    places = ["season", "game_id", "eventnum", "period", "pctimestring", F.col("home_score").cast("bigint"), F.col("away_score").cast("bigint")]
    if train.isEmpty():
        return ev.select(*places, F.lit(None).cast("double").alias("p_home_win"))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50).fit(train)
    pred = model.transform(data)
    return pred.select(*places, vector_to_array("probability")[1].alias("p_home_win"))
