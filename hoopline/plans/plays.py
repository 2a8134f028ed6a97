"""Play-by-play jobs: running score, clutch stats, stints, lineups and on/off splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.functions import sql_text as sql
from hoopline.operators import fives
from hoopline.operators import game_flow as flow
from hoopline.operators import impact
from hoopline.operators import plays as ops
from hoopline.sources.tables import load


def running_score(spark: SparkSession, root: str) -> DataFrame:
    return ops.running_score(load(spark, root, "plays"))


def player_clutch_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.player_clutch_stats(load(spark, root, "plays"))


def ranged_box_points(spark: SparkSession, root: str) -> DataFrame:
    """Shooting numbers of the first half (periods 1-10, elapsed 0 to 14400 tenths)."""
    return ops.ranged_box_points(load(spark, root, "plays"), 1, 10, 2, 0, 14400)


def stints(spark: SparkSession, root: str, regular_only: bool = False) -> DataFrame:
    return ops.on_court_stints(load(spark, root, "plays"), load(spark, root, "box_scores"), regular_only)


def on_court_stints(spark: SparkSession, root: str) -> DataFrame:
    return stints(spark, root).select("season", "game_id", "team_id", "stint", "players", "seconds", "pts_for",
                                      "pts_against")


def lineup_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.lineup_stats(stints(spark, root))


def lineup_duos(spark: SparkSession, root: str) -> DataFrame:
    return ops.lineup_duos(stints(spark, root))


def lineup_trios(spark: SparkSession, root: str) -> DataFrame:
    """Three-player groups inside each stint's five."""
    return ops.lineup_groups(stints(spark, root), 3)


def lineup_quartets(spark: SparkSession, root: str) -> DataFrame:
    """Four-player groups inside each stint's five."""
    return ops.lineup_groups(stints(spark, root), 4)


def on_off_splits(spark: SparkSession, root: str) -> DataFrame:
    """Clutch on/off splits over regular-season games."""
    return ops.on_off_splits(stints(spark, root, regular_only=True), load(spark, root, "box_scores"), load(spark, root, "plays"))


def clutch_on_off_grid(spark: SparkSession, root: str) -> DataFrame:
    """On/off splits over regular-season games for every time window, score state and point difference."""
    return fives.clutch_on_off_grid(load(spark, root, "plays"), load(spark, root, "box_scores"), stints(spark, root, regular_only=True))


def lineup_four_factors(spark: SparkSession, root: str) -> DataFrame:
    """Shooting, turnover, rebound and free-throw rates of every five-player group and its opponents."""
    return fives.lineup_four_factors(load(spark, root, "plays"), stints(spark, root))


def approx_distinct_lineups(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_lineups(stints(spark, root))


def possessions(spark: SparkSession, root: str) -> DataFrame:
    """Every game cut into possessions: team, points, length, and how each began and ended."""
    return flow.possessions(load(spark, root, "plays"))


def game_flow(spark: SparkSession, root: str) -> DataFrame:
    """Points by period, largest lead, time in front, longest run, lead changes and ties of both sides."""
    return flow.game_flow(load(spark, root, "plays"))


def player_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each player's effect on the margin, separated from team-mates and opponents."""
    return impact.player_impact(load(spark, root, "plays"), load(spark, root, "box_scores"))


# ------------------------------------------------------------ restated in SQL (DuckDB)

_EVENTS = f"""SELECT * REPLACE ({sql.pad("game_id")} AS game_id) FROM (SELECT DISTINCT * FROM plays)
  QUALIFY row_number() OVER (PARTITION BY {sql.pad("game_id")}, eventnum ORDER BY eventnum) = 1"""

_SCORED_EVENTS = f"""SELECT *,
  sum(CASE WHEN is_home THEN pts ELSE 0 END) OVER w AS home_score,
  sum(CASE WHEN NOT is_home THEN pts ELSE 0 END) OVER w AS away_score
  FROM ({_EVENTS}) WINDOW w AS (PARTITION BY game_id ORDER BY eventnum ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RUNNING_SCORE_SQL = f"""
SELECT game_id, eventnum, period, pctimestring, CAST(home_score AS BIGINT) AS home_score,
  CAST(away_score AS BIGINT) AS away_score, CAST(home_score - away_score AS BIGINT) AS margin
FROM ({_SCORED_EVENTS})
"""

PLAYER_CLUTCH_STATS_SQL = f"""
WITH e AS (SELECT *, (home_score - CASE WHEN is_home THEN pts ELSE 0 END)
    - (away_score - CASE WHEN NOT is_home THEN pts ELSE 0 END) AS margin_before
  FROM ({_SCORED_EVENTS}) WHERE substr(game_id, 3, 1) = '2'),
c AS (SELECT * FROM e WHERE period >= 4 AND {sql.clock_seconds("pctimestring")} <= 300 AND abs(margin_before) <= 5
  AND player_id IS NOT NULL)
SELECT season, player_id, team_id, count(DISTINCT game_id) AS GP, sum(pts) AS PTS,
  count(*) FILTER (WHERE kind = 'made_shot') AS FGM, count(*) FILTER (WHERE kind IN ('made_shot', 'missed_shot')) AS FGA,
  {sql.ratio("count(*) FILTER (WHERE kind = 'made_shot')", "count(*) FILTER (WHERE kind IN ('made_shot', 'missed_shot'))")} AS FG_PCT,
  count(*) FILTER (WHERE kind = 'made_shot' AND pts = 3) AS FG3M, count(*) FILTER (WHERE kind = 'free_throw_made') AS FTM,
  count(*) FILTER (WHERE kind IN ('free_throw_made', 'free_throw_missed')) AS FTA,
  count(*) FILTER (WHERE kind = 'rebound') AS REB, count(*) FILTER (WHERE kind = 'turnover') AS TOV,
  count(*) FILTER (WHERE kind = 'foul') AS PF
FROM c GROUP BY season, player_id, team_id
"""

RANGED_BOX_POINTS_SQL = f"""
WITH e AS (SELECT * REPLACE ({sql.pad("game_id")} AS game_id) FROM (SELECT DISTINCT * FROM plays)
  WHERE period BETWEEN 1 AND 10 AND {sql.elapsed_tenths("period", "pctimestring")} BETWEEN 0 AND 14400
  AND kind IN ('made_shot', 'missed_shot', 'free_throw_made', 'free_throw_missed') AND player_id IS NOT NULL)
SELECT game_id, team_id, player_id, sum(pts) AS PTS, count(*) FILTER (WHERE kind = 'made_shot') AS FGM,
  count(*) FILTER (WHERE kind IN ('made_shot', 'missed_shot')) AS FGA, count(*) FILTER (WHERE kind = 'free_throw_made') AS FTM,
  count(*) FILTER (WHERE kind IN ('free_throw_made', 'free_throw_missed')) AS FTA
FROM e GROUP BY GROUPING SETS ((game_id, team_id, player_id), (game_id, team_id))
"""

POSSESSIONS_SQL = f"""
WITH b AS (SELECT *, {sql.elapsed_tenths("period", "pctimestring")} / 10.0 AS sec FROM ({_EVENTS}) WHERE team_id IS NOT NULL
  AND kind IN ('made_shot', 'missed_shot', 'free_throw_made', 'free_throw_missed', 'rebound', 'turnover')),
p AS (SELECT *, lag(team_id) OVER w AS t0, lag(kind) OVER w AS k0, lag(sec) OVER w AS a0
  FROM b WINDOW w AS (PARTITION BY game_id, period ORDER BY eventnum)),
n AS (SELECT *, sum(CASE WHEN t0 = team_id THEN 0 ELSE 1 END) OVER (PARTITION BY game_id ORDER BY eventnum) AS possession FROM p)
SELECT min(season) AS season, game_id, CAST(possession AS INTEGER) AS possession, min(period) AS period, min(team_id) AS team_id,
  min(eventnum) AS first_eventnum, max(eventnum) AS last_eventnum, CAST(sum(pts) AS BIGINT) AS pts,
  max(sec) - coalesce(arg_min({{'a': a0}}, eventnum).a, CASE WHEN min(period) <= 4 THEN (min(period) - 1) * 720 ELSE 2880 + (min(period) - 5) * 300 END) AS seconds,
  coalesce(arg_min({{'k': k0}}, eventnum).k, 'period_start') AS began_after, arg_max(kind, eventnum) AS ended_by
FROM n GROUP BY game_id, possession
"""
