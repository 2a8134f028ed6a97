"""Jobs over the response archive: scan, inspect, validate and bind result sets.

Each job takes a session and the folder holding the stored tables, and
returns a DataFrame. Work that needs only request columns (which fetch wins)
never touches the bodies; work on bodies filters by endpoint first so the
Parquet scan skips the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.names import snake_case
from hoopline.operators import envelopes as env
from hoopline.sources.tables import load


def _envelopes(spark: SparkSession, root: str, endpoints: list[str] | None = None) -> DataFrame:
    df = load(spark, root, "envelopes").withColumn("source_file", F.col("_metadata.file_path"))
    if endpoints:
        df = df.where(F.col("endpoint").isin(endpoints))
    return df


def parsed_envelopes(spark: SparkSession, root: str, endpoints: list[str] | None = None) -> DataFrame:
    """Every archived row, parsed where it is read. Repeated rows stay: each job drops them from its
    own narrow result, so that no response body is ever shuffled to find them."""
    return env.parse_envelopes(env.spread(_envelopes(spark, root, endpoints)))


def validated_envelopes(spark: SparkSession, root: str, endpoints: list[str] | None = None) -> DataFrame:
    return env.with_validation(parsed_envelopes(spark, root, endpoints))


def read_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every archived row with whether its body parses; bad bodies stay as rows."""
    return env.read_summary(env.parse_envelopes(env.spread(_envelopes(spark, root))))


def extract_result_sets(spark: SparkSession, root: str) -> DataFrame:
    return env.result_sets(parsed_envelopes(spark, root)).dropDuplicates(["envelope_id", "set_pos"])


def snake_case_names(spark: SparkSession, root: str) -> DataFrame:
    return env.set_name_table(parsed_envelopes(spark, root))


def validate_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One row per envelope with its first fault; checks run inside each row."""
    checked = validated_envelopes(spark, root)
    verdicts = checked.select("envelope_id", "endpoint", "valid", "fault", "fault_set", "fault_row")
    return verdicts.dropDuplicates(["envelope_id"])


def uniquify_names(spark: SparkSession, root: str) -> DataFrame:
    valid = validated_envelopes(spark, root).where("valid")
    return env.uniquified(valid).dropDuplicates(["envelope_id", "set_pos"])


def find_nested_cells(spark: SparkSession, root: str) -> DataFrame:
    found = env.nested_cells(parsed_envelopes(spark, root).where("parsed"))
    return found.dropDuplicates(["envelope_id", "set_pos", "col_pos"])


BOX_BINDING = [("GAME_ID", "string"), ("TEAM_ID", "bigint"), ("PLAYER_ID", "bigint"), ("MIN", "string"), ("PTS", "bigint")]


def rows_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed player lines of every valid box-score response, bound by header name."""
    valid = validated_envelopes(spark, root, ["boxscoretraditionalv2"]).where("valid")
    return env.bind_rows(env.primary_sets(valid), BOX_BINDING, ["envelope_id"]).dropDuplicates(["envelope_id", "row_pos"])


def infer_schema(spark: SparkSession, root: str) -> DataFrame:
    valid = validated_envelopes(spark, root).where("valid")
    return env.column_types(valid).drop("first_pos")


def normalize_result_sets(spark: SparkSession, root: str) -> DataFrame:
    valid = validated_envelopes(spark, root).where("valid")
    named = env.table_names(valid)
    zipped = named.select(
        "envelope_id", "endpoint", F.posexplode(F.arrays_zip("sets", "table_names")).alias("set_pos", "z")
    )
    return zipped.select(
        "envelope_id",
        "endpoint",
        F.col("set_pos").cast("bigint").alias("set_pos"),
        F.col("z.table_names").alias("table_name"),
        F.col("z.sets.header_names").alias("columns"),
        F.size("z.sets.rows").cast("bigint").alias("row_count"),
    ).dropDuplicates(["envelope_id", "set_pos"])


def select_primary(spark: SparkSession, root: str) -> DataFrame:
    valid = validated_envelopes(spark, root).where("valid")
    first = env.primary_sets(valid)
    return first.select(
        "envelope_id", "endpoint", snake_case(F.col("s.name_text")).alias("table_name"),
        F.size("s.rows").cast("bigint").alias("row_count"),
    ).dropDuplicates(["envelope_id"])


def select_by_header(spark: SparkSession, root: str) -> DataFrame:
    hits = env.select_by_game_header(parsed_envelopes(spark, root))
    name = F.coalesce(F.col("hit.name_text"), F.expr("try_variant_get(hit.name, '$', 'string')"))
    return hits.select(
        "envelope_id", "endpoint", name.alias("set_name"),
        F.coalesce(F.size("hit.rows"), F.lit(0)).cast("bigint").alias("row_count"),
    ).dropDuplicates(["envelope_id"])


def latest_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The fetch that counts per unit; bodies are never read."""
    narrow = load(spark, root, "envelopes").select("envelope_id", "endpoint", "season", "game_id", "fetched_at")
    return env.latest_per_unit(narrow, ["endpoint", "season", "game_id"])


def enumerate_game_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct game IDs per schedule response, with the first row that names each."""
    return game_listing(parsed_envelopes(spark, root, ["leaguegamefinder"]))


def game_listing(parsed: DataFrame) -> DataFrame:
    """Lenient game-ID listing of parsed schedule envelopes (see enumerate_game_ids)."""
    hits = env.select_by_game_header(parsed)
    rows = hits.select(
        "envelope_id",
        "season",
        F.array_position("hit.header_names", "GAME_ID").alias("gpos"),
        F.posexplode_outer("hit.rows").alias("row_pos", "r"),
    ).where(F.col("r").isNotNull())
    ids = rows.select(
        "envelope_id",
        "season",
        "row_pos",
        F.expr("CASE WHEN size(r) >= gpos THEN element_at(r, CAST(gpos AS INT)) END").alias("cell"),
    ).where(F.col("cell").isNotNull() & ~F.expr("is_variant_null(cell)"))
    ids = ids.select("envelope_id", "season", "row_pos", F.expr("try_variant_get(cell, '$', 'string')").alias("game_id"))
    return ids.groupBy("envelope_id", "season", "game_id").agg(F.min("row_pos").cast("bigint").alias("first_row"))



# ------------------------------------------------------------ restated in SQL (DuckDB)

LATEST_ENVELOPES_SQL = """
WITH e AS (SELECT DISTINCT envelope_id, endpoint, season, game_id, fetched_at FROM envelopes)
SELECT endpoint, season, game_id, arg_max(envelope_id, (fetched_at, envelope_id)) AS envelope_id,
  max(fetched_at) AS fetched_at, count(DISTINCT envelope_id) AS fetches
FROM e GROUP BY endpoint, season, game_id
"""
