"""Text fragments for the SQL kept beside the jobs (DuckDB dialect).

The SQL kept beside the jobs restates what a job returns, independently of its Spark
plan, so the two can be compared on small tables.
"""

from __future__ import annotations


def pad(c: str) -> str:
    """Zero-pad a game ID to ten characters, never cutting longer values."""
    return f"(CASE WHEN length({c}) >= 10 THEN {c} ELSE lpad({c}, 10, '0') END)"


def minutes(c: str) -> str:
    """'MM:SS' as M + S/60, plain 'M' as M."""
    return (
        f"(CASE WHEN {c} LIKE '%:%' THEN TRY_CAST(split_part({c}, ':', 1) AS DOUBLE) "
        f"+ TRY_CAST(split_part({c}, ':', 2) AS DOUBLE) / 60.0 ELSE TRY_CAST({c} AS DOUBLE) END)"
    )


def text_date(c: str) -> str:
    return f"TRY_CAST(substr({c}, 1, 10) AS DATE)"


def ratio(n: str, d: str) -> str:
    return f"(CAST({n} AS DOUBLE) / NULLIF(CAST({d} AS DOUBLE), 0))"


BOX_LINES = f"SELECT DISTINCT * REPLACE ({pad('game_id')} AS game_id) FROM box_scores"
SCHEDULE_ROWS = f"SELECT DISTINCT * REPLACE ({pad('game_id')} AS game_id) FROM team_games"
SCHEDULE_ROWS = (
    f"SELECT * FROM ({SCHEDULE_ROWS}) QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY season_id NULLS FIRST, "
    "team_abbreviation NULLS FIRST, team_name NULLS FIRST, game_date NULLS FIRST, matchup NULLS FIRST, wl NULLS FIRST, "
    "season NULLS FIRST, season_type NULLS FIRST) = 1"
)


def clock_seconds(c: str) -> str:
    return f"(TRY_CAST(split_part({c}, ':', 1) AS BIGINT) * 60 + TRY_CAST(split_part({c}, ':', 2) AS BIGINT))"


def elapsed_tenths(p: str, c: str) -> str:
    r = clock_seconds(c)
    return (
        f"(CASE WHEN {p} <= 4 THEN ({p} - 1) * 7200 + 7200 - 10 * {r} "
        f"ELSE 28800 + ({p} - 5) * 3000 + 3000 - 10 * {r} END)"
    )
