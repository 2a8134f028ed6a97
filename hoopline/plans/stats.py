"""Statistics jobs over the landed tables under a folder.

Each job reads only the tables (and, through column pruning, only the
columns) it needs and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.functions import sql_text as sql
from hoopline.operators import facts, filters, player_stats, playoffs, team_stats, tracking
from hoopline.sources.tables import load


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load(spark, root, n) for n in names]


# ------------------------------------------------------------ players


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    box, sched = _t(spark, root, "box_scores", "team_games")
    return player_stats.player_season_stats(box, sched)


def player_splits(spark: SparkSession, root: str) -> DataFrame:
    """A player's regular-season record and scoring split by location, result, month, break and rest."""
    box, sched = _t(spark, root, "box_scores", "team_games")
    return player_stats.player_splits(box, sched)


def per_mode(spark: SparkSession, root: str) -> DataFrame:
    return player_stats.per_mode(player_season_stats(spark, root))


def rank_columns(spark: SparkSession, root: str) -> DataFrame:
    return player_stats.rank_columns(player_season_stats(spark, root))


def player_career_stats(spark: SparkSession, root: str) -> DataFrame:
    (box,) = _t(spark, root, "box_scores")
    return player_stats.player_career_stats(box)


def player_game_log(spark: SparkSession, root: str) -> DataFrame:
    box, sched = _t(spark, root, "box_scores", "team_games")
    return player_stats.player_game_log(box, sched)


def league_leaders(spark: SparkSession, root: str) -> DataFrame:
    (box,) = _t(spark, root, "box_scores")
    return player_stats.league_leaders(box)


def approx_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    (box,) = _t(spark, root, "box_scores")
    return player_stats.points_quantiles(box)


def game_leaders(spark: SparkSession, root: str) -> DataFrame:
    (box,) = _t(spark, root, "box_scores")
    return player_stats.game_leaders(box)


def filter_by_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Box lines of centres playing against Western Conference opponents."""
    box, sched, players, teams = _t(spark, root, "box_scores", "team_games", "players", "teams")
    return player_stats.filter_by_attributes(box, sched, players, teams, position_letter="C", vs_conference="West")


# ------------------------------------------------------------ teams and games


def box_score(spark: SparkSession, root: str) -> DataFrame:
    (box,) = _t(spark, root, "box_scores")
    return team_stats.box_score(box)


def advanced_box_score(spark: SparkSession, root: str) -> DataFrame:
    (box,) = _t(spark, root, "box_scores")
    return team_stats.advanced_box_score(box)


def team_measure_families(spark: SparkSession, root: str) -> DataFrame:
    (box,) = _t(spark, root, "box_scores")
    return team_stats.team_measure_families(box)


def team_per_possession(spark: SparkSession, root: str) -> DataFrame:
    """Per-100-possession rates, pace and pace-adjusted scoring per team and season."""
    (box,) = _t(spark, root, "box_scores")
    return team_stats.team_per_possession(box)


def team_season_stats(spark: SparkSession, root: str) -> DataFrame:
    box, sched = _t(spark, root, "box_scores", "team_games")
    return team_stats.team_season_stats(box, sched)


def find_games(spark: SparkSession, root: str) -> DataFrame:
    sched, box = _t(spark, root, "team_games", "box_scores")
    return team_stats.find_games(sched, box)


def team_game_log(spark: SparkSession, root: str) -> DataFrame:
    sched, box = _t(spark, root, "team_games", "box_scores")
    return team_stats.team_game_log(sched, box)


def team_splits(spark: SparkSession, root: str) -> DataFrame:
    sched, box = _t(spark, root, "team_games", "box_scores")
    return team_stats.team_splits(sched, box)


def conference_standings(spark: SparkSession, root: str) -> DataFrame:
    sched, teams = _t(spark, root, "team_games", "teams")
    return team_stats.conference_standings(sched, teams)


def standings_by_date(spark: SparkSession, root: str) -> DataFrame:
    sched, teams = _t(spark, root, "team_games", "teams")
    return team_stats.standings_by_date(sched, teams)


def scoreboard(spark: SparkSession, root: str) -> DataFrame:
    sched, box = _t(spark, root, "team_games", "box_scores")
    return team_stats.scoreboard(sched, box)


def scoreboard_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The scoreboard with each side's game leaders and conference standing as of the day."""
    sched, box, teams = _t(spark, root, "team_games", "box_scores", "teams")
    return team_stats.scoreboard_leaders(sched, box, teams)


def player_playoff_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Player statistics by playoff round; rounds follow from the order in which teams met."""
    sched, box = _t(spark, root, "team_games", "box_scores")
    return playoffs.player_playoff_rounds(sched, box)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    sched, box = _t(spark, root, "team_games", "box_scores")
    return team_stats.head_to_head(sched, box)


def strength_of_schedule(spark: SparkSession, root: str) -> DataFrame:
    sched, box = _t(spark, root, "team_games", "box_scores")
    return team_stats.strength_of_schedule(sched, box)


def schedule_home_away(spark: SparkSession, root: str) -> DataFrame:
    (sched,) = _t(spark, root, "team_games")
    return facts.schedule_home_away(sched)


def enrich_facts(spark: SparkSession, root: str) -> DataFrame:
    box, sched, teams, players = _t(spark, root, "box_scores", "team_games", "teams", "players")
    return facts.enrich_facts(box, sched, teams, players)


def enrich_plays(spark: SparkSession, root: str) -> DataFrame:
    """Play-by-play events with game date, team name and player name."""
    plays, sched, teams, players = _t(spark, root, "plays", "team_games", "teams", "players")
    return facts.enrich_plays(plays, sched, teams, players)


def merge_measures(spark: SparkSession, root: str) -> DataFrame:
    box, trk = _t(spark, root, "box_scores", "tracking_lines")
    return facts.merge_measures(box, trk)


# ------------------------------------------------------------ tracking


def tracking_stats(spark: SparkSession, root: str) -> DataFrame:
    (trk,) = _t(spark, root, "tracking_lines")
    return tracking.tracking_stats(trk)


def team_tracking_stats(spark: SparkSession, root: str) -> DataFrame:
    (trk,) = _t(spark, root, "tracking_lines")
    return tracking.team_tracking_stats(trk)


# ------------------------------------------------------------ filters


def filter_games(spark: SparkSession, root: str) -> DataFrame:
    """Road wins of the 2023-24 regular season between January and March 2024."""
    (sched,) = _t(spark, root, "team_games")
    return filters.filter_games(sched, season="2023-24", season_type="Regular Season", location="Road", outcome="W",
                                date_from="01/01/2024", date_to="03/31/2024", team_id="0", opponent_abbreviation="",
                                game_id="", month="0")


def last_n_games(spark: SparkSession, root: str) -> DataFrame:
    (sched,) = _t(spark, root, "team_games")
    return filters.last_n_games(sched, 10)


def filter_plays(spark: SparkSession, root: str) -> DataFrame:
    """Events of the last four minutes of the fourth period."""
    (plays,) = _t(spark, root, "plays")
    return filters.filter_plays(plays, start_period=4, end_period=10, range_type=2, start_range=26400, end_range=28800)


# ------------------------------------------------------------ restated in SQL (DuckDB)
# Each constant restates a job's result from the table definitions alone.

_LINES = sql.BOX_LINES
_SCHED = sql.SCHEDULE_ROWS
_MIN = sql.minutes("min")
_COUNTS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "tov", "stl", "blk", "pf", "pts",
           "plus_minus"]
_BOX_ORDER = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts",
              "plus_minus"]

PLAYER_SEASON_STATS_SQL = f"""
WITH lines AS ({_LINES}),
played AS (SELECT *, {_MIN} AS m,
  (CAST(coalesce(pts >= 10, false) AS INT) + CAST(coalesce(reb >= 10, false) AS INT) + CAST(coalesce(ast >= 10, false) AS INT) + CAST(coalesce(stl >= 10, false) AS INT)
   + CAST(coalesce(blk >= 10, false) AS INT)) AS tens
  FROM lines WHERE substr(game_id, 3, 1) = '2' AND min IS NOT NULL),
sched AS ({_SCHED}),
j AS (SELECT p.*, s.wl FROM played p LEFT JOIN sched s ON p.game_id = s.game_id AND p.team_id = s.team_id),
a AS (SELECT season, player_id, team_id, arg_max(player_name, game_id) AS player_name, count(*) AS GP,
  count(*) FILTER (WHERE wl = 'W') AS W, count(*) FILTER (WHERE wl = 'L') AS L, sum(m) AS MIN,
  {", ".join(f"sum({c}) AS {c.upper()}" for c in _COUNTS)},
  count(*) FILTER (WHERE tens >= 2) AS DD2, count(*) FILTER (WHERE tens >= 3) AS TD3
  FROM j GROUP BY season, player_id, team_id)
SELECT season, player_id, team_id, player_name, GP, W, L, {sql.ratio("W", "W + L")} AS W_PCT, MIN,
  FGM, FGA, {sql.ratio("FGM", "FGA")} AS FG_PCT, FG3M, FG3A, {sql.ratio("FG3M", "FG3A")} AS FG3_PCT,
  FTM, FTA, {sql.ratio("FTM", "FTA")} AS FT_PCT, OREB, DREB, REB, AST, TOV, STL, BLK, PF, PTS, PLUS_MINUS, DD2, TD3
FROM a
"""

PER_MODE_SQL = f"""
WITH s AS ({PLAYER_SEASON_STATS_SQL}),
modes AS (SELECT * FROM (VALUES ('Totals'), ('PerGame'), ('Per36'), ('PerMinute')) t(per_mode))
SELECT season, player_id, team_id, per_mode, GP, MIN,
  {", ".join(
      f"CASE per_mode WHEN 'Totals' THEN CAST({c} AS DOUBLE) WHEN 'PerGame' THEN {sql.ratio(c, 'GP')} "
      f"WHEN 'Per36' THEN {sql.ratio(c + ' * 36', 'MIN')} ELSE {sql.ratio(c, 'MIN')} END AS {c}"
      for c in ["PTS", "REB", "AST", "FGA"])}
FROM s, modes
"""

RANK_COLUMNS_SQL = f"""
WITH s AS ({PLAYER_SEASON_STATS_SQL})
SELECT season, player_id, team_id,
  {", ".join(
      f"{c}, CASE WHEN {c} IS NULL THEN NULL ELSE CAST(rank() OVER (PARTITION BY season, {c} IS NULL ORDER BY {c} DESC) AS INT) END AS {c}_RANK"
      for c in ["PTS", "REB", "AST", "FG_PCT"])}
FROM s
"""

PLAYER_CAREER_STATS_SQL = f"""
WITH lines AS ({_LINES}),
p AS (SELECT *, {_MIN} AS m, CASE substr(game_id, 3, 1) WHEN '1' THEN 'Pre Season' WHEN '2' THEN 'Regular Season'
  WHEN '4' THEN 'Playoffs' END AS season_type FROM lines WHERE min IS NOT NULL),
seasons AS (SELECT player_id, season_type, season, false AS is_career, count(*) AS GP, sum(m) AS MIN, sum(pts) AS PTS,
  sum(reb) AS REB, sum(ast) AS AST, sum(fgm) AS FGM, sum(fga) AS FGA FROM p GROUP BY player_id, season_type, season),
careers AS (SELECT player_id, season_type, NULL AS season, true AS is_career, count(*) AS GP, sum(m) AS MIN,
  sum(pts) AS PTS, sum(reb) AS REB, sum(ast) AS AST, sum(fgm) AS FGM, sum(fga) AS FGA FROM p GROUP BY player_id, season_type)
SELECT *, {sql.ratio("FGM", "FGA")} AS FG_PCT,
  CAST(rank() OVER (PARTITION BY season_type, season ORDER BY PTS DESC) AS INT) AS PTS_RANK FROM seasons
UNION ALL
SELECT *, {sql.ratio("FGM", "FGA")} AS FG_PCT, CAST(NULL AS INT) AS PTS_RANK FROM careers
"""

PLAYER_GAME_LOG_SQL = f"""
WITH lines AS ({_LINES}), sched AS ({_SCHED})
SELECT l.season, l.player_id, l.team_id, l.game_id, {sql.text_date("s.game_date")} AS game_date, s.matchup, s.wl,
  {sql.minutes("l.min")} AS min, l.pts, l.reb, l.ast, l.plus_minus
FROM lines l LEFT JOIN sched s ON l.game_id = s.game_id AND l.team_id = s.team_id
WHERE l.min IS NOT NULL
"""

LEAGUE_LEADERS_SQL = f"""
WITH lines AS ({_LINES}),
t AS (SELECT season, player_id, sum(pts) AS PTS, count(*) AS GP FROM lines
  WHERE substr(game_id, 3, 1) = '2' AND min IS NOT NULL GROUP BY season, player_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY PTS DESC NULLS LAST) AS INT) AS RANK FROM t)
SELECT season, player_id, RANK, PTS, GP, {sql.ratio("PTS", "GP")} AS PTS_PER_GAME FROM r WHERE RANK <= 10
"""

GAME_LEADERS_SQL = f"""
WITH lines AS ({_LINES}),
p AS (SELECT * FROM lines WHERE min IS NOT NULL),
long AS (SELECT game_id, team_id, player_id, 'PTS' AS stat, pts AS value FROM p
  UNION ALL SELECT game_id, team_id, player_id, 'REB', reb FROM p
  UNION ALL SELECT game_id, team_id, player_id, 'AST', ast FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id, team_id, stat ORDER BY value DESC NULLS LAST, player_id) AS rn
  FROM long)
SELECT game_id, team_id, stat, player_id, value FROM r WHERE rn = 1
"""

BOX_SCORE_SQL = f"""
WITH lines AS (SELECT *, {_MIN} AS min_played FROM ({_LINES}))
SELECT game_id, team_id, player_id, min_played AS MIN, {", ".join(f"{c} AS {c.upper()}" for c in _BOX_ORDER)}
FROM lines
UNION ALL
SELECT game_id, team_id, NULL, sum(min_played), {", ".join(f"sum({c})" for c in _BOX_ORDER)}
FROM lines GROUP BY game_id, team_id
"""

_TEAM_GAMES_ALL = f"""SELECT season, game_id, team_id, sum({_MIN}) AS MIN,
  {", ".join(f"sum({c}) AS {c.upper()}" for c in _COUNTS)} FROM ({_LINES}) GROUP BY season, game_id, team_id"""


def _poss(p: str) -> str:
    return f"({p}FGA + 0.44 * {p}FTA - {p}OREB + {p}TOV)"


ADVANCED_BOX_SCORE_SQL = f"""
WITH tg AS ({_TEAM_GAMES_ALL}),
j AS (SELECT t.*, o.PTS AS OPP_PTS, o.FGA AS OPP_FGA, o.FTA AS OPP_FTA, o.OREB AS OPP_OREB, o.DREB AS OPP_DREB,
  o.TOV AS OPP_TOV FROM tg t LEFT JOIN tg o ON t.game_id = o.game_id AND t.team_id != o.team_id),
k AS (SELECT *, {_poss("")} AS POSS, {_poss("OPP_")} AS OPP_POSS FROM j)
SELECT game_id, team_id, CAST(POSS AS DOUBLE) AS POSS, {sql.ratio("100 * PTS", "POSS")} AS OFF_RATING,
  {sql.ratio("100 * OPP_PTS", "OPP_POSS")} AS DEF_RATING,
  {sql.ratio("100 * PTS", "POSS")} - {sql.ratio("100 * OPP_PTS", "OPP_POSS")} AS NET_RATING,
  {sql.ratio("48 * POSS", "MIN / 5")} AS PACE, {sql.ratio("FGM + 0.5 * FG3M", "FGA")} AS EFG_PCT,
  {sql.ratio("PTS", "2 * (FGA + 0.44 * FTA)")} AS TS_PCT, {sql.ratio("OREB", "OREB + OPP_DREB")} AS OREB_PCT,
  {sql.ratio("DREB", "DREB + OPP_OREB")} AS DREB_PCT, {sql.ratio("TOV", "POSS")} AS TOV_PCT,
  {sql.ratio("FTA", "FGA")} AS FTA_RATE
FROM k
"""

_MF_COLS = ["PTS", "FGM", "FGA", "FG3M", "FTA", "OREB", "DREB", "TOV"]

TEAM_MEASURE_FAMILIES_SQL = f"""
WITH tg AS (SELECT * FROM ({_TEAM_GAMES_ALL}) WHERE substr(game_id, 3, 1) = '2'),
j AS (SELECT t.*, {", ".join(f"o.{c} AS OPP_{c}" for c in _MF_COLS)} FROM tg t
  JOIN tg o ON t.game_id = o.game_id AND t.team_id != o.team_id),
s AS (SELECT season, team_id, count(*) AS GP, sum(MIN) AS MIN, {", ".join(f"sum({c}) AS {c}" for c in _MF_COLS)},
  {", ".join(f"sum(OPP_{c}) AS OPP_{c}" for c in _MF_COLS)} FROM j GROUP BY season, team_id),
k AS (SELECT *, {_poss("")} AS POSS, {_poss("OPP_")} AS OPP_POSS FROM s)
SELECT season, team_id, GP, {sql.ratio("100 * PTS", "POSS")} AS OFF_RATING, {sql.ratio("100 * OPP_PTS", "OPP_POSS")} AS DEF_RATING,
  {sql.ratio("100 * PTS", "POSS")} - {sql.ratio("100 * OPP_PTS", "OPP_POSS")} AS NET_RATING,
  {sql.ratio("48 * POSS", "MIN / 5")} AS PACE, {sql.ratio("FGM + 0.5 * FG3M", "FGA")} AS EFG_PCT,
  {sql.ratio("FTA", "FGA")} AS FTA_RATE, {sql.ratio("TOV", "POSS")} AS TM_TOV_PCT,
  {sql.ratio("OREB", "OREB + OPP_DREB")} AS OREB_PCT, {sql.ratio("OPP_FGM + 0.5 * OPP_FG3M", "OPP_FGA")} AS OPP_EFG_PCT,
  {sql.ratio("OPP_FTA", "OPP_FGA")} AS OPP_FTA_RATE, {sql.ratio("OPP_TOV", "OPP_POSS")} AS OPP_TOV_PCT,
  {sql.ratio("OPP_OREB", "OPP_OREB + DREB")} AS OPP_OREB_PCT
FROM k
"""

_TEAM_GAMES_PLAYED = f"""SELECT season, game_id, team_id, sum({_MIN}) AS MIN,
  {", ".join(f"sum({c}) AS {c.upper()}" for c in _COUNTS)} FROM ({_LINES}) WHERE min IS NOT NULL
  GROUP BY season, game_id, team_id"""

_TS_COLS = ["FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST", "TOV", "STL", "BLK", "PF", "PTS"]

TEAM_SEASON_STATS_SQL = f"""
WITH tg AS (SELECT * FROM ({_TEAM_GAMES_PLAYED}) WHERE substr(game_id, 3, 1) = '2'),
sched AS ({_SCHED}),
j AS (SELECT t.*, o.PTS AS OPP_PTS, o.team_id AS opp_team, s.wl FROM tg t
  LEFT JOIN tg o ON t.game_id = o.game_id AND t.team_id != o.team_id
  LEFT JOIN sched s ON t.game_id = s.game_id AND t.team_id = s.team_id),
a AS (SELECT season, team_id, count(*) AS GP, count(*) FILTER (WHERE wl = 'W') AS W, count(*) FILTER (WHERE wl = 'L') AS L, sum(MIN) AS MIN,
  {", ".join(f"sum({c}) AS {c}" for c in _TS_COLS)},
  sum(CASE WHEN opp_team IS NOT NULL THEN OPP_PTS END) AS OPP_PTS,
  sum(CASE WHEN opp_team IS NOT NULL THEN PTS - OPP_PTS END) AS PLUS_MINUS FROM j GROUP BY season, team_id)
SELECT season, team_id, GP, W, L, {sql.ratio("W", "W + L")} AS W_PCT, MIN, FGM, FGA, {sql.ratio("FGM", "FGA")} AS FG_PCT,
  FG3M, FG3A, {sql.ratio("FG3M", "FG3A")} AS FG3_PCT, FTM, FTA, {sql.ratio("FTM", "FTA")} AS FT_PCT,
  OREB, DREB, REB, AST, TOV, STL, BLK, PF, PTS, OPP_PTS, PLUS_MINUS FROM a
"""

FIND_GAMES_SQL = f"""
WITH tg AS ({_TEAM_GAMES_PLAYED}),
rows AS (SELECT DISTINCT * FROM team_games),
j AS (SELECT r.season_id, r.team_id, r.team_abbreviation, r.team_name, r.game_id, r.game_date, r.matchup, r.wl,
  t.*, o.PTS AS OPP_PTS FROM rows r
  LEFT JOIN tg t ON {sql.pad("r.game_id")} = t.game_id AND r.team_id = t.team_id
  LEFT JOIN tg o ON t.game_id = o.game_id AND t.team_id != o.team_id)
SELECT season_id, team_id, team_abbreviation, team_name, game_id, game_date, matchup, wl, MIN, FGM, FGA,
  {sql.ratio("FGM", "FGA")} AS FG_PCT, FG3M, FG3A, {sql.ratio("FG3M", "FG3A")} AS FG3_PCT, FTM, FTA,
  {sql.ratio("FTM", "FTA")} AS FT_PCT, OREB, DREB, REB, AST, STL, BLK, TOV, PF, PTS, PTS - OPP_PTS AS PLUS_MINUS
FROM j
"""

_REG_ROWS = "SELECT DISTINCT * FROM team_games WHERE season_type = 'Regular Season'"

TEAM_GAME_LOG_SQL = f"""
WITH g AS (SELECT *, {sql.text_date("game_date")} AS d FROM ({_REG_ROWS})),
pts AS (SELECT game_id, team_id, sum(pts) AS PTS FROM ({_LINES}) GROUP BY game_id, team_id),
r AS (SELECT g.*, 
  sum(CASE WHEN wl = 'W' THEN 1 ELSE 0 END) OVER w AS W,
  sum(CASE WHEN wl = 'L' THEN 1 ELSE 0 END) OVER w AS L
  FROM g WINDOW w AS (PARTITION BY season, team_id ORDER BY d, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.season, r.team_id, r.game_id, r.d AS game_date, r.matchup, r.wl, p.PTS, CAST(r.W AS BIGINT) AS W,
  CAST(r.L AS BIGINT) AS L, {sql.ratio("r.W", "r.W + r.L")} AS W_PCT
FROM r LEFT JOIN pts p ON {sql.pad("r.game_id")} = p.game_id AND r.team_id = p.team_id
"""

TEAM_SPLITS_SQL = f"""
WITH log AS ({TEAM_GAME_LOG_SQL}),
seq AS (SELECT *, lag(game_date) OVER (PARTITION BY season, team_id ORDER BY game_date, game_id) AS prev FROM log),
g AS (SELECT *, greatest(date_diff('day', prev, game_date) - 1, 0) AS rest,
  make_date(CAST(substr(season, 1, 4) AS INT) + 1, 2, 16) AS brk FROM seq),
long AS (
  SELECT season, team_id, 'Overall' AS group_set, 'Overall' AS group_value, wl, PTS FROM g
  UNION ALL SELECT season, team_id, 'Location', CASE WHEN matchup LIKE '% vs. %' THEN 'Home'
    WHEN matchup LIKE '% @ %' THEN 'Road' END, wl, PTS FROM g
  UNION ALL SELECT season, team_id, 'WinsLosses', CASE wl WHEN 'W' THEN 'Wins' WHEN 'L' THEN 'Losses' END, wl, PTS FROM g
  UNION ALL SELECT season, team_id, 'Month', monthname(game_date), wl, PTS FROM g
  UNION ALL SELECT season, team_id, 'PrePostAllStar', CASE WHEN game_date < brk THEN 'Pre All-Star'
    ELSE 'Post All-Star' END, wl, PTS FROM g
  UNION ALL SELECT season, team_id, 'DaysRest', CASE WHEN prev IS NULL THEN NULL WHEN rest = 0 THEN '0 Days Rest'
    WHEN rest = 1 THEN '1 Day Rest' WHEN rest = 2 THEN '2 Days Rest' ELSE '3+ Days Rest' END, wl, PTS FROM g)
SELECT season, team_id, group_set, group_value, count(*) AS GP, count(*) FILTER (WHERE wl = 'W') AS W, count(*) FILTER (WHERE wl = 'L') AS L,
  {sql.ratio("count(*) FILTER (WHERE wl = 'W')", "count(*) FILTER (WHERE wl = 'W') + count(*) FILTER (WHERE wl = 'L')")} AS W_PCT, sum(PTS) AS PTS
FROM long WHERE group_value IS NOT NULL GROUP BY season, team_id, group_set, group_value
"""

CONFERENCE_STANDINGS_SQL = f"""
WITH r AS (SELECT g.*, t.conference FROM ({_REG_ROWS}) g JOIN teams t ON g.team_id = t.team_id
  WHERE t.conference IS NOT NULL),
a AS (SELECT season, conference, team_id, count(*) FILTER (WHERE wl = 'W') AS W, count(*) FILTER (WHERE wl = 'L') AS L FROM r
  GROUP BY season, conference, team_id),
k AS (SELECT *, {sql.ratio("W", "W + L")} AS W_PCT FROM a),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY season, conference ORDER BY W_PCT DESC NULLS LAST, W DESC,
  team_id) AS INT) AS CONF_RANK FROM k)
SELECT x.season, x.conference, x.team_id, x.W, x.L, x.W_PCT, x.CONF_RANK,
  ((l.W - x.W) + (x.L - l.L)) / 2.0 AS GAMES_BEHIND
FROM rk x JOIN rk l ON x.season = l.season AND x.conference = l.conference AND l.CONF_RANK = 1
"""

STANDINGS_BY_DATE_SQL = f"""
WITH r AS (SELECT g.*, {sql.text_date("g.game_date")} AS d, t.conference FROM ({_REG_ROWS}) g
  JOIN teams t ON g.team_id = t.team_id WHERE t.conference IS NOT NULL),
dates AS (SELECT DISTINCT season, {sql.text_date("game_date")} AS as_of FROM ({_REG_ROWS}) WHERE season IN (SELECT season FROM r)),
teams_s AS (SELECT DISTINCT season, conference, team_id FROM r),
grid AS (SELECT t.*, d.as_of FROM teams_s t JOIN dates d ON t.season = d.season),
rec AS (SELECT g.season, g.as_of, g.team_id, g.conference, count(*) FILTER (WHERE r.wl = 'W') AS W, count(*) FILTER (WHERE r.wl = 'L') AS L
  FROM grid g LEFT JOIN r ON r.season = g.season AND r.team_id = g.team_id AND r.d <= g.as_of
  GROUP BY g.season, g.as_of, g.team_id, g.conference),
k AS (SELECT *, {sql.ratio("W", "W + L")} AS W_PCT FROM rec)
SELECT season, as_of, team_id, conference, W, L, W_PCT,
  CAST(row_number() OVER (PARTITION BY season, as_of, conference ORDER BY W_PCT DESC NULLS LAST, W DESC, team_id) AS INT)
  AS CONF_RANK FROM k
"""

SCHEDULE_HOME_AWAY_SQL = f"""
SELECT game_id, min(season) AS season, min({sql.text_date("game_date")}) AS game_date,
  min(CASE WHEN matchup LIKE '% vs. %' THEN team_id END) AS home_team_id,
  min(CASE WHEN matchup LIKE '% @ %' THEN team_id END) AS away_team_id
FROM (SELECT DISTINCT * FROM team_games) GROUP BY game_id
"""

_SCORED = f"""
WITH games AS ({SCHEDULE_HOME_AWAY_SQL}),
pts AS (SELECT game_id, team_id, sum(pts) AS pts FROM ({_LINES}) GROUP BY game_id, team_id)
SELECT g.*, h.pts AS home_pts, a.pts AS away_pts FROM games g
LEFT JOIN pts h ON {sql.pad("g.game_id")} = h.game_id AND g.home_team_id = h.team_id
LEFT JOIN pts a ON {sql.pad("g.game_id")} = a.game_id AND g.away_team_id = a.team_id
"""

SCOREBOARD_SQL = f"""
WITH s AS ({_SCORED}),
p AS (SELECT * FROM s WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL),
last AS (SELECT x.game_id, arg_max(y.game_id, (y.game_date, y.game_id)) AS lg, max((y.game_date, y.game_id)) AS k
  FROM p x JOIN p y ON least(x.home_team_id, x.away_team_id) = least(y.home_team_id, y.away_team_id)
   AND greatest(x.home_team_id, x.away_team_id) = greatest(y.home_team_id, y.away_team_id)
   AND (y.game_date, y.game_id) < (x.game_date, x.game_id)
  GROUP BY x.game_id),
ser AS (SELECT x.game_id,
  count(*) FILTER (WHERE y.home_pts IS NOT NULL AND y.away_pts IS NOT NULL AND
    ((y.home_team_id = x.home_team_id AND y.home_pts > y.away_pts) OR (y.away_team_id = x.home_team_id AND y.away_pts > y.home_pts))) AS hw,
  count(*) FILTER (WHERE y.home_pts IS NOT NULL AND y.away_pts IS NOT NULL AND
    ((y.home_team_id = x.away_team_id AND y.home_pts > y.away_pts) OR (y.away_team_id = x.away_team_id AND y.away_pts > y.home_pts))) AS aw
  FROM p x LEFT JOIN p y ON x.season = y.season
   AND least(x.home_team_id, x.away_team_id) = least(y.home_team_id, y.away_team_id)
   AND greatest(x.home_team_id, x.away_team_id) = greatest(y.home_team_id, y.away_team_id)
   AND (y.game_date, y.game_id) < (x.game_date, x.game_id)
  GROUP BY x.game_id)
SELECT s.season, s.game_id, s.game_date, s.home_team_id, s.away_team_id, s.home_pts, s.away_pts,
  l.lg AS last_meeting_game_id, l.k[1] AS last_meeting_date, CAST(r.hw AS BIGINT) AS home_series_wins,
  CAST(r.aw AS BIGINT) AS away_series_wins
FROM s LEFT JOIN last l ON s.game_id = l.game_id LEFT JOIN ser r ON s.game_id = r.game_id
"""

HEAD_TO_HEAD_SQL = f"""
WITH s AS ({_SCORED}),
p AS (SELECT season, least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
  CASE WHEN home_team_id < away_team_id THEN home_pts ELSE away_pts END AS a,
  CASE WHEN home_team_id < away_team_id THEN away_pts ELSE home_pts END AS b FROM s
  WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_pts IS NOT NULL AND away_pts IS NOT NULL)
SELECT season, team_a, team_b, count(*) AS GAMES, count(*) FILTER (WHERE a > b) AS A_WINS, count(*) FILTER (WHERE b > a) AS B_WINS,
  sum(a) AS A_PTS, sum(b) AS B_PTS FROM p GROUP BY season, team_a, team_b
"""

STRENGTH_OF_SCHEDULE_SQL = f"""
WITH reg AS ({_REG_ROWS}),
games AS (SELECT game_id, min(season) AS season, min(CASE WHEN matchup LIKE '% vs. %' THEN team_id END) AS h,
  min(CASE WHEN matchup LIKE '% @ %' THEN team_id END) AS a FROM reg GROUP BY game_id),
g AS (SELECT * FROM games WHERE h IS NOT NULL AND a IS NOT NULL),
rate AS (SELECT season, team_id, {sql.ratio("count(*) FILTER (WHERE wl = 'W')", "count(*) FILTER (WHERE wl = 'W') + count(*) FILTER (WHERE wl = 'L')")} AS r
  FROM reg GROUP BY season, team_id),
net AS (SELECT season, team_id, NET_RATING FROM ({TEAM_MEASURE_FAMILIES_SQL})),
sides AS (SELECT season, game_id, h AS team_id, a AS opp FROM g UNION ALL SELECT season, game_id, a, h FROM g)
SELECT s.season, s.team_id, count(*) AS GP, avg(rate.r) AS SOS_WIN_PCT, avg(net.NET_RATING) AS SOS_NET_RATING
FROM sides s LEFT JOIN rate ON rate.season = s.season AND rate.team_id = s.opp
LEFT JOIN net ON net.season = s.season AND net.team_id = s.opp
GROUP BY s.season, s.team_id
"""

ENRICH_FACTS_SQL = f"""
WITH lines AS ({_LINES}), sched AS ({_SCHED})
SELECT l.season, l.game_id, l.team_id, l.player_id, l.pts, {sql.text_date("s.game_date")} AS game_date, s.matchup, s.wl,
  t.team_name, t.conference, p.position, p.country
FROM lines l LEFT JOIN sched s ON l.game_id = s.game_id AND l.team_id = s.team_id
LEFT JOIN teams t ON l.team_id = t.team_id LEFT JOIN players p ON l.player_id = p.player_id
"""

MERGE_MEASURES_SQL = f"""
WITH b AS (SELECT * FROM ({_LINES}) QUALIFY row_number() OVER (PARTITION BY game_id, player_id
  ORDER BY season NULLS FIRST, team_id NULLS FIRST, pts NULLS FIRST, {sql.minutes("min")} NULLS FIRST) = 1),
t AS (SELECT * REPLACE ({sql.pad("game_id")} AS game_id) FROM tracking_lines QUALIFY row_number() OVER (
  PARTITION BY {sql.pad("game_id")}, player_id
  ORDER BY season NULLS FIRST, team_id NULLS FIRST, min NULLS FIRST, dist_feet NULLS FIRST, touches NULLS FIRST) = 1)
SELECT coalesce(b.season, t.season) AS season, coalesce(b.game_id, t.game_id) AS game_id,
  coalesce(b.player_id, t.player_id) AS player_id, coalesce(b.team_id, t.team_id) AS team_id, b.pts,
  {sql.minutes("b.min")} AS min, t.min AS trk_min, t.dist_feet, t.touches
FROM b FULL OUTER JOIN t ON b.game_id = t.game_id AND b.player_id = t.player_id
"""

TRACKING_STATS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tracking_lines)
SELECT season, player_id, team_id, count(DISTINCT game_id) AS GP, sum(min) AS MIN, sum(dist_feet) AS DIST_FEET,
  sum(dist_feet) / 5280.0 AS DIST_MILES, sum(dist_feet_off) / 5280.0 AS DIST_MILES_OFF,
  sum(dist_feet_def) / 5280.0 AS DIST_MILES_DEF,
  sum(CASE WHEN avg_speed IS NOT NULL THEN avg_speed * min END) / NULLIF(sum(CASE WHEN avg_speed IS NOT NULL THEN min END), 0)
  AS AVG_SPEED, sum(touches) AS TOUCHES, sum(passes) AS PASSES
FROM t GROUP BY season, player_id, team_id
"""

TEAM_TRACKING_STATS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tracking_lines)
SELECT season, team_id, count(DISTINCT game_id) AS GP, sum(min) AS MIN, sum(dist_feet) AS DIST_FEET,
  sum(dist_feet) / 5280.0 AS DIST_MILES,
  sum(CASE WHEN avg_speed IS NOT NULL THEN avg_speed * min END) / NULLIF(sum(CASE WHEN avg_speed IS NOT NULL THEN min END), 0)
  AS AVG_SPEED, sum(touches) AS TOUCHES, sum(passes) AS PASSES
FROM t GROUP BY season, team_id
"""

FILTER_GAMES_SQL = f"""
SELECT * FROM team_games
WHERE season = '2023-24' AND season_type = 'Regular Season' AND matchup LIKE '% @ %' AND wl = 'W'
  AND {sql.text_date("game_date")} BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

LAST_N_GAMES_SQL = f"""
WITH g AS (SELECT season, team_id, game_id, max({sql.text_date("game_date")}) AS game_date FROM team_games
  GROUP BY season, team_id, game_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY season, team_id ORDER BY game_date DESC, game_id DESC) AS INT)
  AS recency FROM g)
SELECT season, team_id, game_id, game_date, recency FROM r WHERE recency <= 10
"""

FILTER_PLAYS_SQL = f"""
SELECT * FROM plays WHERE period BETWEEN 4 AND 10 AND {sql.elapsed_tenths("period", "pctimestring")} BETWEEN 26400 AND 28800
"""

FILTER_BY_ATTRIBUTES_SQL = f"""
SELECT b.* FROM box_scores b
WHERE b.player_id IN (SELECT player_id FROM players WHERE position LIKE '%C%')
  AND EXISTS (SELECT 1 FROM team_games s JOIN teams t ON s.team_id = t.team_id
    WHERE {sql.pad("s.game_id")} = {sql.pad("b.game_id")} AND s.team_id != b.team_id AND t.conference = 'West')
"""


TEAM_PER_POSSESSION_SQL = f"""
WITH tg AS (SELECT * FROM ({_TEAM_GAMES_ALL}) WHERE substr(game_id, 3, 1) = '2'),
s AS (SELECT season, team_id, count(*) AS GP, sum(MIN) AS MIN, sum(PTS) AS PTS, sum(REB) AS REB, sum(AST) AS AST,
  sum(FGA) AS FGA, CAST(sum(FGA) + 0.44 * sum(FTA) - sum(OREB) + sum(TOV) AS DOUBLE) AS POSS FROM tg GROUP BY season, team_id),
k AS (SELECT *, {sql.ratio("48 * POSS", "MIN / 5")} AS PACE,
  {sql.ratio("48 * sum(POSS) OVER (PARTITION BY season)", "sum(MIN) OVER (PARTITION BY season) / 5")} AS LEAGUE_PACE FROM s)
SELECT season, team_id, GP, POSS, PACE, LEAGUE_PACE, {sql.ratio("100 * PTS", "POSS")} AS PTS_PER100,
  {sql.ratio("100 * REB", "POSS")} AS REB_PER100, {sql.ratio("100 * AST", "POSS")} AS AST_PER100,
  {sql.ratio("100 * FGA", "POSS")} AS FGA_PER100,
  {sql.ratio("PTS", "GP")} * {sql.ratio("LEAGUE_PACE", "PACE")} AS PTS_PER_GAME_PACE_ADJ
FROM k
"""

PLAYER_SPLITS_SQL = f"""
WITH lines AS (SELECT season, game_id, team_id, player_id, pts FROM ({_LINES})
  WHERE substr(game_id, 3, 1) = '2' AND min IS NOT NULL),
sched AS ({_SCHED}),
g0 AS (SELECT l.*, {sql.text_date("s.game_date")} AS game_date, s.matchup, s.wl FROM lines l
  LEFT JOIN sched s ON l.game_id = s.game_id AND l.team_id = s.team_id),
g AS (SELECT *, lag(game_date) OVER (PARTITION BY season, player_id ORDER BY game_date, game_id) AS prev,
  make_date(CAST(substr(season, 1, 4) AS INT) + 1, 2, 16) AS brk FROM g0),
r AS (SELECT *, greatest(date_diff('day', prev, game_date) - 1, 0) AS rest FROM g),
long AS (
  SELECT season, player_id, 'Overall' AS group_set, 'Overall' AS group_value, wl, pts FROM r
  UNION ALL SELECT season, player_id, 'Location', CASE WHEN matchup LIKE '% vs. %' THEN 'Home'
    WHEN matchup LIKE '% @ %' THEN 'Road' END, wl, pts FROM r
  UNION ALL SELECT season, player_id, 'WinsLosses', CASE wl WHEN 'W' THEN 'Wins' WHEN 'L' THEN 'Losses' END, wl, pts FROM r
  UNION ALL SELECT season, player_id, 'Month', monthname(game_date), wl, pts FROM r
  UNION ALL SELECT season, player_id, 'PrePostAllStar', CASE WHEN game_date < brk THEN 'Pre All-Star'
    WHEN game_date IS NOT NULL THEN 'Post All-Star' END, wl, pts FROM r
  UNION ALL SELECT season, player_id, 'DaysRest', CASE WHEN prev IS NULL OR game_date IS NULL THEN NULL
    WHEN rest = 0 THEN '0 Days Rest' WHEN rest = 1 THEN '1 Day Rest' WHEN rest = 2 THEN '2 Days Rest'
    ELSE '3+ Days Rest' END, wl, pts FROM r)
SELECT season, player_id, group_set, group_value, count(*) AS GP, count(*) FILTER (WHERE wl = 'W') AS W,
  count(*) FILTER (WHERE wl = 'L') AS L,
  {sql.ratio("count(*) FILTER (WHERE wl = 'W')", "count(*) FILTER (WHERE wl = 'W') + count(*) FILTER (WHERE wl = 'L')")} AS W_PCT,
  sum(pts) AS PTS, {sql.ratio("sum(pts)", "count(*)")} AS PTS_PER_GAME
FROM long WHERE group_value IS NOT NULL GROUP BY season, player_id, group_set, group_value
"""

ENRICH_PLAYS_SQL = f"""
WITH d AS (SELECT game_id, min({sql.text_date("game_date")}) AS game_date FROM ({_SCHED}) GROUP BY game_id)
SELECT p.*, d.game_date, t.team_name, pl.player_name
FROM plays p LEFT JOIN d ON {sql.pad("p.game_id")} = d.game_id
LEFT JOIN teams t ON p.team_id = t.team_id LEFT JOIN players pl ON p.player_id = pl.player_id
"""


def _side_sql(side: str) -> tuple[str, str]:
    """A side's leaders and standing: joins and columns."""
    joins, shown = "", []
    for stat in ("pts", "reb", "ast"):
        a = f"{side}_{stat}"
        joins += f" LEFT JOIN leaders {a} ON {a}.game_id = {sql.pad('g.game_id')} AND {a}.team_id = g.{side}_team_id AND {a}.stat = '{stat.upper()}'\n"
        shown += [f"{a}.player_id AS {a}_leader", f"{a}.value AS {a}_high"]
    joins += f" ASOF LEFT JOIN standings {side}_s ON {side}_s.season = g.season AND {side}_s.team_id = g.{side}_team_id AND {side}_s.as_of <= g.game_date\n"
    return joins, ", ".join(shown)


_HOME_SQL, _AWAY_SQL = _side_sql("home"), _side_sql("away")

SCOREBOARD_LEADERS_SQL = f"""
WITH games AS ({SCOREBOARD_SQL}), leaders AS ({GAME_LEADERS_SQL}), standings AS ({STANDINGS_BY_DATE_SQL})
SELECT g.*, {_HOME_SQL[1]}, {_AWAY_SQL[1]}, home_s.W AS home_w, home_s.L AS home_l, home_s.CONF_RANK AS home_conf_rank,
  away_s.W AS away_w, away_s.L AS away_l, away_s.CONF_RANK AS away_conf_rank
FROM games g {_HOME_SQL[0]} {_AWAY_SQL[0]}
"""

PLAYER_PLAYOFF_ROUNDS_SQL = f"""
WITH games AS (SELECT season, {sql.pad("game_id")} AS game_id, game_date, home_team_id AS h, away_team_id AS a FROM ({SCHEDULE_HOME_AWAY_SQL})
  WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND substr({sql.pad("game_id")}, 3, 1) = '4'),
sides AS (SELECT season, game_id, game_date, h AS team_id, a AS opponent FROM games UNION ALL SELECT season, game_id, game_date, a, h FROM games),
series AS (SELECT season, team_id, opponent, row_number() OVER (PARTITION BY season, team_id ORDER BY min((game_date, game_id))) AS n
  FROM sides GROUP BY season, team_id, opponent),
rounds AS (SELECT s.season, s.team_id, s.opponent, CAST(greatest(s.n, o.n) AS INTEGER) AS round FROM series s
  JOIN series o ON o.season = s.season AND o.team_id = s.opponent AND o.opponent = s.team_id)
SELECT s.season, l.player_id, l.team_id, r.round, count(DISTINCT s.opponent) AS opponents, count(*) AS GP, sum({sql.minutes("l.min")}) AS MIN,
  CAST(sum(l.pts) AS BIGINT) AS PTS, CAST(sum(l.reb) AS BIGINT) AS REB, CAST(sum(l.ast) AS BIGINT) AS AST, {sql.ratio("sum(l.fgm)", "sum(l.fga)")} AS FG_PCT
FROM ({sql.BOX_LINES}) l JOIN sides s ON s.game_id = l.game_id AND s.team_id = l.team_id
JOIN rounds r ON r.season = s.season AND r.team_id = s.team_id AND r.opponent = s.opponent
WHERE l.min IS NOT NULL GROUP BY s.season, l.player_id, l.team_id, r.round
"""
