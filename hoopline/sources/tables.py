"""Declared schemas of the stored tables and a reader that never infers types.

Each stored table lives at ``<root>/<name>.parquet`` (a file or a folder of
part files). Reading with the declared schema keeps identifiers such as game
IDs as text and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOX_COUNTS = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
    "ast", "stl", "blk", "tov", "pf", "pts", "plus_minus",
]

SCHEMAS = {
    "teams": (
        "team_id bigint, team_abbreviation string, team_name string, team_city string, "
        "conference string, division string, league_id string, year_founded bigint"
    ),
    "players": (
        "player_id bigint, player_name string, team_id bigint, position string, height string, "
        "weight bigint, birthdate string, country string, college string, draft_year bigint, "
        "draft_number bigint"
    ),
    "team_games": (
        "season_id string, team_id bigint, team_abbreviation string, team_name string, "
        "game_id string, game_date string, matchup string, wl string, season string, "
        "season_type string"
    ),
    "box_scores": (
        "season string, game_id string, team_id bigint, team_abbreviation string, "
        "player_id bigint, player_name string, start_position string, comment string, "
        "min string, " + ", ".join(f"{c} bigint" for c in BOX_COUNTS)
    ),
    "plays": (
        "season string, game_id string, eventnum bigint, period bigint, pctimestring string, "
        "wctimestring string, team_id bigint, is_home boolean, player_id bigint, kind string, "
        "pts bigint, sub_in_id bigint, description string"
    ),
    "tracking_lines": (
        "season string, game_id string, team_id bigint, player_id bigint, min double, "
        "dist_feet double, dist_feet_off double, dist_feet_def double, avg_speed double, "
        "touches bigint, passes bigint"
    ),
    "envelopes": (
        "envelope_id string, endpoint string, season string, game_id string, params string, "
        "fetched_at timestamp, body string"
    ),
    "tracking_responses": "response_id string, params string, fetched_at timestamp, body string",
    "ledger": "domain string, key string, completed_at timestamp",
    "manifests": "path string, written_at timestamp, body string",
    "requests": (
        "request_id string, run_id string, ts timestamp, endpoint string, attempt bigint, "
        "status bigint, error_class string, duration_s double"
    ),
    "run_events": (
        "ts timestamp, run_id string, name string, "
        "labels array<struct<key: string, value: string>>, value double"
    ),
    "log_lines": "file string, line_no bigint, line string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
