"""Landed facts: cleaned box lines and schedule rows, and the joins between them.

Box lines and schedule rows are cleaned the same way everywhere: game IDs
get their leading zeros back and exact repeated rows count once. Joins to the
schedule always use (game_id, team_id) or the one-row-per-game fold, so facts
are never multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopline.functions.columns import (
    is_home_matchup,
    is_road_matchup,
    minutes_played,
    pad_game_id,
    season_type_digit,
    text_date,
)
from hoopline.sources.tables import BOX_COUNTS


def box_lines(box_scores: DataFrame) -> DataFrame:
    """Box lines with padded game IDs, exact repeats once, hash-partitioned by game.

    De-duplication needs an exchange anyway; keying it by game (a bounded
    unit) lets per-game and per-team-game steps reuse it without another.
    """
    return box_scores.withColumn("game_id", pad_game_id("game_id")).repartition("game_id").distinct()


def played(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("min").isNotNull())


def regular_season(df: DataFrame, game_id: str = "game_id") -> DataFrame:
    return df.where(season_type_digit(game_id) == "2")


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: of rows that disagree, the smallest in column order (nulls first)."""
    rest = F.min(F.struct(*[c for c in df.columns if c not in keys])).alias("_rest")
    return df.groupBy(*keys).agg(rest).select(*[c if c in keys else f"_rest.{c}" for c in df.columns])


def schedule_rows(team_games: DataFrame) -> DataFrame:
    """Schedule rows with padded game IDs, one per game and team, so that joins never multiply facts."""
    return one_per_key(team_games.withColumn("game_id", pad_game_id("game_id")), ["game_id", "team_id"])


def schedule_home_away(team_games: DataFrame) -> DataFrame:
    """One row per game with home and away team (null when a side has no row).

    Exact repeated rows count once; if rows disagree the smallest team_id wins.
    """
    rows = team_games.distinct()
    return rows.groupBy("game_id").agg(
        F.min("season").alias("season"),
        F.min(text_date("game_date")).alias("game_date"),
        F.min(F.when(is_home_matchup("matchup"), F.col("team_id"))).alias("home_team_id"),
        F.min(F.when(is_road_matchup("matchup"), F.col("team_id"))).alias("away_team_id"),
    )


def line_minutes(lines: DataFrame, out: str = "min_played") -> DataFrame:
    return lines.withColumn(out, minutes_played("min"))


def team_game_totals(lines: DataFrame) -> DataFrame:
    """Per (season, game_id, team_id): summed minutes and counts of played lines."""
    pl = line_minutes(played(lines))
    aggs = [F.sum("min_played").alias("MIN")] + [F.sum(c).alias(c.upper()) for c in BOX_COUNTS]
    return pl.groupBy("season", "game_id", "team_id").agg(*aggs)


def with_opponent(team_games_totals: DataFrame, cols: list[str]) -> DataFrame:
    """Attach the other team of the same game (``OPP_<col>``); null when there is none.

    A window over the game's rows (at most two teams) replaces a self-join:
    the opponent is the row before or behind. When the game does not have
    exactly two teams, no opponent is set.
    """
    game = Window.partitionBy("game_id")
    order = game.orderBy("team_id")
    out = team_games_totals.withColumn("_two", F.count(F.lit(1)).over(game) == 2).withColumn("_first", F.row_number().over(order) == 1)
    for c in ["team_id", *cols]:
        other = F.when(F.col("_first"), F.lead(c).over(order)).otherwise(F.lag(c).over(order))
        out = out.withColumn("opp_team_id" if c == "team_id" else f"OPP_{c}", F.when(F.col("_two"), other))
    return out.drop("_two", "_first")


def game_points(box_scores: DataFrame) -> DataFrame:
    """Points per (game_id, team_id) from box lines (padded, repeats once)."""
    return box_lines(box_scores).groupBy("game_id", "team_id").agg(F.sum("pts").alias("pts"))


def scored_games(team_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Games folded to home/away with each side's points (null without lines).

    The schedule rows meet the per-team points in one join on (game, team),
    then a single per-game aggregation picks each side; when rows disagree
    the smallest team_id wins, together with its points.
    """
    rows = team_games.distinct().withColumn("_pg", pad_game_id("game_id"))
    pts = game_points(box_scores).select(F.col("game_id").alias("_g"), F.col("team_id").alias("_t"), "pts")
    j = rows.join(pts, (F.col("_pg") == F.col("_g")) & (F.col("team_id") == F.col("_t")), "left")
    home, road = is_home_matchup("matchup"), is_road_matchup("matchup")
    return j.groupBy("game_id").agg(
        F.min("season").alias("season"),
        F.min(text_date("game_date")).alias("game_date"),
        F.min(F.when(home, F.col("team_id"))).alias("home_team_id"),
        F.min(F.when(road, F.col("team_id"))).alias("away_team_id"),
        F.min_by(F.col("pts"), F.when(home, F.col("team_id"))).alias("home_pts"),
        F.min_by(F.col("pts"), F.when(road, F.col("team_id"))).alias("away_pts"),
    )


def enrich_facts(box_scores: DataFrame, team_games: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Box lines with schedule, team and player context; one row per line."""
    lines = box_lines(box_scores)
    sched = schedule_rows(team_games).select(
        F.col("game_id").alias("_g"), F.col("team_id").alias("_t"),
        text_date("game_date").alias("game_date"), "matchup", "wl",
    )
    # Dimensions have one row per ID (teams, players); the schedule has one
    # row per (game, team) once repeats are removed.
    t = teams.select(F.col("team_id").alias("_tt"), "team_name", "conference")
    p = players.select(F.col("player_id").alias("_pp"), "position", "country")
    out = lines.join(sched, (F.col("game_id") == F.col("_g")) & (F.col("team_id") == F.col("_t")), "left")
    out = out.join(t, F.col("team_id") == F.col("_tt"), "left").join(p, F.col("player_id") == F.col("_pp"), "left")
    return out.select(
        "season", "game_id", "team_id", "player_id", "pts", "game_date", "matchup", "wl",
        "team_name", "conference", "position", "country",
    )


def enrich_plays(plays: DataFrame, team_games: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Every event with its game date, the acting team's name and the acting player's name.

    Events join the schedule on (padded game, team) after schedule repeats
    are removed, and the dimensions on their IDs, so each event stays one row.
    """
    ev = plays.withColumn("_pg", pad_game_id("game_id"))
    dates = schedule_rows(team_games).groupBy("game_id").agg(F.min(text_date("game_date")).alias("game_date"))
    dates = dates.select(F.col("game_id").alias("_g"), "game_date")
    t = teams.select(F.col("team_id").alias("_tt"), "team_name")
    p = players.select(F.col("player_id").alias("_pp"), "player_name")
    out = ev.join(dates, F.col("_pg") == F.col("_g"), "left")
    out = out.join(t, F.col("team_id") == F.col("_tt"), "left").join(p, F.col("player_id") == F.col("_pp"), "left")
    return out.select(*plays.columns, "game_date", "team_name", "player_name")


def merge_measures(box_scores: DataFrame, tracking_lines: DataFrame) -> DataFrame:
    """Box line and tracking line of each (game, player) side by side (full outer)."""
    box = box_lines(box_scores).select(
        "season", "game_id", "player_id", "team_id", "pts", minutes_played("min").alias("min")
    )
    box = one_per_key(box, ["game_id", "player_id"])
    trk = tracking_lines.withColumn("game_id", pad_game_id("game_id")).distinct().select(
        F.col("season").alias("t_season"), F.col("game_id").alias("t_game"), F.col("player_id").alias("t_player"),
        F.col("team_id").alias("t_team"), F.col("min").alias("trk_min"), "dist_feet", "touches",
    )
    trk = one_per_key(trk, ["t_game", "t_player"])
    j = box.join(trk, (F.col("game_id") == F.col("t_game")) & (F.col("player_id") == F.col("t_player")), "full")
    return j.select(
        F.coalesce("season", "t_season").alias("season"),
        F.coalesce("game_id", "t_game").alias("game_id"),
        F.coalesce("player_id", "t_player").alias("player_id"),
        F.coalesce("team_id", "t_team").alias("team_id"),
        "pts", "min", "trk_min", "dist_feet", "touches",
    )


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, null when den is zero or null."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))
