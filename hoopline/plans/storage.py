"""Jobs over the ledger and table sinks: membership, marks, manifests, writes and reads.

Jobs that write take their output location from ``hoopline.session.run_folder``:
a fresh folder per run under the cluster's shared checkpoint folder. The
ledger given as input is copied there first, so a job never alters its input.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions import sql_text as sql
from hoopline.operators import ledger as L
from hoopline.operators import tables as TB
from hoopline.operators.tasks import task_count
from hoopline.session import run_folder
from hoopline.sources import sinks
from hoopline.sources.tables import SCHEMAS, load


def pending_keys(spark: SparkSession, root: str) -> DataFrame:
    sched = load(spark, root, "team_games").select("season", "game_id", "team_id")
    return L.pending_keys(sched, "game_id", load(spark, root, "ledger"), "games")


def completed_keys(spark: SparkSession, root: str) -> DataFrame:
    sched = load(spark, root, "team_games")
    return L.completed_keys(sched, "game_id", load(spark, root, "ledger"), "games")


def ledger_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return L.snapshot(load(spark, root, "ledger"))


def manifest_to_ledger(spark: SparkSession, root: str) -> DataFrame:
    return L.manifest_rows(load(spark, root, "manifests"))


MARK_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def mark_completed(spark: SparkSession, root: str) -> DataFrame:
    """Mark every stored box-score game ID done in domain 'games'; returns the ledger state."""
    folder = run_folder(spark, "mark")
    ledger_path = f"{folder}/ledger"
    marks = L.marks(load(spark, root, "box_scores"), "game_id", "games", MARK_TIME)
    L.with_marks(load(spark, root, "ledger"), marks).write.parquet(ledger_path)
    return spark.read.schema(L.LEDGER_SCHEMA).parquet(ledger_path)


def reset_ledger(spark: SparkSession, root: str, domain: str | None = "games") -> DataFrame:
    """Forget the marks of one domain; the ledger is rewritten without them."""
    folder = run_folder(spark, "reset")
    ledger_path = f"{folder}/ledger"
    load(spark, root, "ledger").write.mode("overwrite").parquet(ledger_path)
    kept = L.forget(spark.read.schema(L.LEDGER_SCHEMA).parquet(ledger_path), domain)
    rewritten = f"{folder}/ledger_v2"
    kept.write.mode("overwrite").parquet(rewritten)
    return spark.read.schema(L.LEDGER_SCHEMA).parquet(rewritten)


def drop_pending_rows(spark: SparkSession, root: str) -> DataFrame:
    sched = load(spark, root, "team_games")
    pending = L.pending_padded(sched, "game_id", load(spark, root, "ledger"), "games")
    return TB.drop_pending_rows(load(spark, root, "box_scores"), pending, "game_id")


def union_tables(spark: SparkSession, root: str) -> DataFrame:
    return TB.union_tables(load(spark, root, "team_games"), load(spark, root, "box_scores"))


def ensure_season(spark: SparkSession, root: str) -> DataFrame:
    return TB.ensure_season(load(spark, root, "teams"), "2024-25")


def ensure_game_columns(spark: SparkSession, root: str) -> DataFrame:
    return TB.ensure_game_columns(load(spark, root, "players"), "2024-25", "0022400001")


def pad_ids(spark: SparkSession, root: str) -> DataFrame:
    return TB.pad_ids(load(spark, root, "box_scores"), "game_id")


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write box scores as games.csv and read the file back as text."""
    folder = run_folder(spark, "csv")
    box = load(spark, root, "box_scores")
    path = sinks.write_csv(box, folder, "games")
    text_schema = ", ".join(f"`{c}` string" for c in box.columns)
    return sinks.read_csv_table(spark, path, text_schema)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the schedule as CSV and read it back with a declared schema (team_id as bigint)."""
    folder = run_folder(spark, "read")
    path = sinks.write_csv(load(spark, root, "team_games"), folder, "schedule")
    schema = SCHEMAS["team_games"]
    return sinks.read_csv_table(spark, path, schema)


def write_table(spark: SparkSession, root: str) -> DataFrame:
    """Write all plays partitioned by season, then rewrite one season; read the table back."""
    folder = run_folder(spark, "table")
    path = f"{folder}/play_by_play"
    plays = load(spark, root, "plays")
    # A writing task sorts its rows by season, so rows are dealt in ranges of a fixed size: few files, bounded memory.
    dealt = plays.repartitionByRange(task_count(plays), "season", "game_id")
    sinks.write_table(dealt, path)
    sinks.write_table(dealt.where(F.col("season") == "2023-24"), path)
    cols = plays.columns
    return sinks.read_table(spark, path, SCHEMAS["plays"]).select(*cols)


# ------------------------------------------------------------ restated in SQL (DuckDB)

PENDING_KEYS_SQL = """
SELECT season, game_id, team_id FROM team_games
WHERE game_id NOT IN (SELECT key FROM ledger WHERE domain = 'games')
"""

COMPLETED_KEYS_SQL = """
SELECT g.game_id, max(l.completed_at) AS completed_at
FROM (SELECT DISTINCT game_id FROM team_games) g JOIN ledger l ON l.domain = 'games' AND l.key = g.game_id
GROUP BY g.game_id
"""

LEDGER_SNAPSHOT_SQL = """
SELECT domain, key, max(completed_at) AS completed_at, count(*) AS marks FROM ledger GROUP BY domain, key
"""

RESET_LEDGER_SQL = """
SELECT domain, key, completed_at FROM ledger WHERE domain != 'games'
"""

MARK_COMPLETED_SQL = """
WITH marks AS (SELECT DISTINCT 'games' AS domain, game_id AS key, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS completed_at
  FROM box_scores WHERE game_id IS NOT NULL AND length(game_id) > 0)
SELECT domain, key, max(completed_at) AS completed_at FROM ledger
WHERE (domain, key) NOT IN (SELECT (domain, key) FROM marks) OR key IS NULL OR domain IS NULL GROUP BY domain, key
UNION ALL SELECT * FROM marks
"""

DROP_PENDING_ROWS_SQL = f"""
WITH pending AS (SELECT DISTINCT {sql.pad("game_id")} AS g FROM team_games
  WHERE {sql.pad("game_id")} NOT IN (SELECT {sql.pad("key")} FROM ledger WHERE domain = 'games'))
SELECT * REPLACE ({sql.pad("game_id")} AS game_id) FROM box_scores
WHERE {sql.pad("game_id")} NOT IN (SELECT g FROM pending)
"""

UNION_TABLES_SQL = """
SELECT * FROM team_games UNION ALL BY NAME SELECT * FROM box_scores
"""

ENSURE_SEASON_SQL = """
SELECT '2024-25' AS season, * FROM teams
"""

ENSURE_GAME_COLUMNS_SQL = """
SELECT '2024-25' AS season, '0022400001' AS game_id, * FROM players
"""

PAD_IDS_SQL = f"""
SELECT DISTINCT game_id, {sql.pad("game_id")} AS padded FROM box_scores WHERE game_id IS NOT NULL
"""

MANIFEST_TO_LEDGER_SQL = r"""
WITH m AS (SELECT path, TRY_CAST(body AS JSON) AS j FROM manifests),
o AS (SELECT path, j FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
d AS (SELECT path, unnest(json_keys(j)) AS domain, j FROM o),
dv AS (SELECT path, domain, json_extract(j, '$."' || replace(domain, '"', '\"') || '"') AS v FROM d),
k AS (SELECT path, domain, v, unnest(json_keys(v)) AS key FROM dv WHERE json_type(v) = 'OBJECT'),
t AS (SELECT path, domain, key, json_extract(v, '$."' || replace(key, '"', '\"') || '"') AS tv FROM k)
SELECT path, domain, key,
  CASE WHEN json_type(tv) = 'VARCHAR'
        AND regexp_matches(tv ->> '$', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
       THEN TRY_CAST(tv ->> '$' AS TIMESTAMPTZ) END AS completed_at
FROM t
"""
