"""Playoff rounds, which no table names: they follow from the order in which teams met their opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopline.functions.columns import minutes_played, pad_game_id, season_type_digit
from hoopline.operators.facts import box_lines, played, ratio, schedule_home_away


def playoff_rounds(team_games: DataFrame) -> DataFrame:
    """Per playoff game and team: season, opponent and round.

    All games of two teams in a season are one series. A team's series are numbered as they start, and a
    series' round is the greater of its two teams' numbers. Windows run over a team's series, at most one
    for each opponent, and never over its games.
    """
    games = schedule_home_away(team_games).withColumn("game_id", pad_game_id("game_id"))
    games = games.where((season_type_digit("game_id") == "4") & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    pair = F.array_sort(F.array("home_team_id", "away_team_id"))
    games = games.select("season", "game_id", "game_date", pair.alias("pair"))
    series = games.groupBy("season", "pair").agg(F.min(F.struct("game_date", "game_id")).alias("start"))
    teams = series.select("season", "pair", "start", F.explode("pair").alias("team_id"))
    teams = teams.withColumn("number", F.row_number().over(Window.partitionBy("season", "team_id").orderBy("start")))
    rounds = teams.groupBy("season", "pair").agg(F.max("number").alias("round"))
    rounds = games.select("season", "game_id", "pair").join(rounds, ["season", "pair"])
    sides = rounds.select("season", "game_id", "round", "pair", F.explode("pair").alias("team_id"))
    opponent = F.when(F.col("team_id") == F.col("pair")[0], F.col("pair")[1]).otherwise(F.col("pair")[0])
    return sides.select("season", "game_id", "team_id", opponent.alias("opponent"), "round")


def player_playoff_rounds(team_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Per (season, player, team, round): opponents, games, minutes, points, rebounds, assists and shooting."""
    lines = played(box_lines(box_scores)).drop("season").join(playoff_rounds(team_games), ["game_id", "team_id"])
    total = lines.groupBy("season", "player_id", "team_id", "round").agg(
        F.count_distinct("opponent").alias("opponents"), F.count(F.lit(1)).alias("GP"), F.sum(minutes_played("min")).alias("MIN"),
        *[F.sum(c).alias(c.upper()) for c in ("pts", "reb", "ast", "fgm", "fga")],
    )
    return total.withColumn("FG_PCT", ratio("FGM", "FGA")).drop("FGM", "FGA")
