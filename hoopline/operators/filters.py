"""Request-style filters over landed tables: game finder, recent games, play ranges.

Filters are plain predicates on stored columns, so Catalyst pushes the
equality parts (season, season type, outcome, period) into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import elapsed_tenths, is_home_matchup, is_road_matchup, pad_game_id, text_date
from hoopline.operators.running import running_sums


def _off(value) -> bool:
    return value is None or str(value) in ("", "0")


def _mdy(value: str):
    return datetime.strptime(value, "%m/%d/%Y").date()


def filter_games(team_games: DataFrame, season=None, season_type=None, location=None, outcome=None,
                 date_from=None, date_to=None, team_id=None, opponent_abbreviation=None, game_id=None,
                 month=None, league_id=None, season_segment=None, vs_conference=None, teams: DataFrame | None = None,
                 player_id=None, box_scores: DataFrame | None = None, all_star_month: int = 2,
                 all_star_day: int = 16) -> DataFrame:
    """Team-game rows passing the game-finder filters; '' or '0' means no filter.

    Dates are month/day/year and inclusive; location is 'Home' or 'Road';
    outcome is 'W' or 'L'; league is the game ID's two-digit prefix;
    season_segment is 'Pre All-Star' or 'Post All-Star'. ``vs_conference``
    needs ``teams`` and keeps games whose other team is in that conference;
    ``player_id`` needs ``box_scores`` and keeps the team's games in which
    the player has a line. Both are semi-joins, so rows are never multiplied.
    """
    conds = []
    if not _off(season):
        conds.append(F.col("season") == season)
    if not _off(season_type):
        conds.append(F.col("season_type") == season_type)
    if not _off(location):
        conds.append(is_road_matchup("matchup") if location == "Road" else is_home_matchup("matchup"))
    if not _off(outcome):
        conds.append(F.col("wl") == outcome)
    day = text_date("game_date")
    if not _off(date_from):
        conds.append(day >= F.lit(_mdy(date_from)))
    if not _off(date_to):
        conds.append(day <= F.lit(_mdy(date_to)))
    if not _off(team_id):
        conds.append(F.col("team_id") == int(team_id))
    if not _off(opponent_abbreviation):
        conds.append(F.col("matchup").endswith(" " + opponent_abbreviation))
    if not _off(game_id):
        conds.append(F.col("game_id") == game_id)
    if not _off(month):
        conds.append(F.month(day) == int(month))
    if not _off(league_id):
        conds.append(F.substring(pad_game_id("game_id"), 1, 2) == league_id)
    if not _off(season_segment):
        brk = F.make_date(F.substring("season", 1, 4).cast("int") + 1, F.lit(all_star_month), F.lit(all_star_day))
        conds.append(day < brk if season_segment == "Pre All-Star" else day >= brk)
    out = team_games
    for c in conds:
        out = out.where(c)
    if not _off(vs_conference):
        if teams is None:
            raise ValueError("vs_conference needs the teams table")
        in_conf = teams.where(F.col("conference") == vs_conference).select(F.col("team_id").alias("_ct"))
        others = team_games.select(pad_game_id("game_id").alias("_og"), F.col("team_id").alias("_ot")).distinct()
        others = others.join(in_conf, F.col("_ot") == F.col("_ct"), "left_semi")
        out = out.join(others, (pad_game_id("game_id") == F.col("_og")) & (F.col("team_id") != F.col("_ot")), "left_semi")
    if not _off(player_id):
        if box_scores is None:
            raise ValueError("player_id needs the box_scores table")
        lines = box_scores.where(F.col("player_id") == int(player_id)).select(
            pad_game_id("game_id").alias("_pg"), F.col("team_id").alias("_pt"))
        out = out.join(lines, (pad_game_id("game_id") == F.col("_pg")) & (F.col("team_id") == F.col("_pt")), "left_semi")
    return out


def last_n_games(team_games: DataFrame, n: int = 10) -> DataFrame:
    """Each team's latest ``n`` games of each season (0 keeps all), with recency from 1.

    Recency is a running count from the latest game backwards, computed per
    day first (see ``running_sums``), so a team with very many games never
    lands in a single window partition.
    """
    games = team_games.select("season", "team_id", "game_id", text_date("game_date").alias("game_date"))
    games = games.groupBy("season", "team_id", "game_id").agg(F.max("game_date").alias("game_date"))
    games = games.withColumn("_one", F.lit(1))
    ranked = running_sums(games, ["season", "team_id"], "game_date", "game_id", ["_one"], descending=True)
    ranked = ranked.withColumn("recency", F.col("run__one").cast("int"))
    if n:
        ranked = ranked.where(F.col("recency") <= n)
    return ranked.select("season", "team_id", "game_id", "game_date", "recency")


def filter_plays(plays: DataFrame, start_period: int = 0, end_period: int = 10, range_type: int = 0,
                 start_range: int = 0, end_range: int = 0) -> DataFrame:
    """Events within period bounds and, unless range_type is 0, an elapsed-time range (tenths)."""
    cond = F.col("period").between(start_period, end_period)
    if range_type != 0:
        cond = cond & elapsed_tenths("period", "pctimestring").between(start_range, end_range)
    return plays.where(cond)
