"""The load of player tracking: twelve families of measures, fetched one by one, in one wide table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.operators import envelopes as env
from hoopline.session import run_folder
from hoopline.sources import sinks
from hoopline.sources.tables import load

#: The measure families as requests name them, each with its columns.
FAMILIES = {
    "SpeedDistance": ("DIST_FEET", "AVG_SPEED"),
    "Rebounding": ("REB_CHANCES", "REB_CONTESTED"),
    "Possessions": ("TOUCHES", "AVG_SEC_PER_TOUCH"),
    "CatchShoot": ("CATCH_SHOOT_FGA", "CATCH_SHOOT_PTS"),
    "PullUpShot": ("PULL_UP_FGA", "PULL_UP_PTS"),
    "Defense": ("RIM_FGA_FACED", "AVG_DEFENDER_FEET"),
    "Drives": ("DRIVES", "DRIVE_PTS"),
    "Passing": ("PASSES_MADE", "PASSES_RECEIVED"),
    "ElbowTouch": ("ELBOW_TOUCHES", "ELBOW_TOUCH_PTS"),
    "PostTouch": ("POST_TOUCHES", "POST_TOUCH_PTS"),
    "PaintTouch": ("PAINT_TOUCHES", "PAINT_TOUCH_PTS"),
    "Efficiency": ("TRACKED_PTS", "AVG_SHOT_FEET"),
}
TABLE = (
    "league_id string, season string, PLAYER_ID bigint, TEAM_ID bigint, PLAYER_NAME string, GP bigint, W bigint, L bigint, MIN double, "
    + ", ".join(f"{c} double" for columns in FAMILIES.values() for c in columns)
)
KEYS = ["league_id", "season", "PLAYER_ID", "TEAM_ID"]
UNIT = ["league_id", "season", "family"]


def requested(responses: DataFrame) -> DataFrame:
    """Responses with the league, season and family that their parameters ask for; others are left out."""
    param = lambda name: F.get_json_object("params", f"$.{name}")
    named = responses.select(
        F.col("response_id").alias("envelope_id"), "fetched_at", "body",
        param("LeagueID").alias("league_id"), param("Season").alias("season"), param("PtMeasureType").alias("family"),
    )
    return named.where(F.col("league_id").isNotNull() & F.col("season").isNotNull() & F.col("family").isin(*FAMILIES))


def checked_winners(responses: DataFrame) -> DataFrame:
    """The latest response of each unit, parsed and checked where it is read; repeated rows stay.

    Only names and times are shuffled to find the latest. Their names are stored, so that the planner knows
    how few they are when it picks out the bodies.
    """
    asked = requested(responses)
    latest = env.latest_per_unit(asked.drop("body"), UNIT).select("envelope_id")
    names = sinks.stored(latest, f"{run_folder(responses.sparkSession, 'tracking-winners')}/names")
    return env.with_validation(env.parse_envelopes(asked.join(names, "envelope_id", "left_semi")))


def number(header: str, kind: str) -> Column:
    """The cell under ``header`` of a row, or null if it is no number."""
    at = F.nullif(F.array_position("names", F.lit(header)), F.lit(0)).cast("int")
    is_number = F.try_element_at("kinds", at).isin(env.KIND_INT, env.KIND_NUMBER)
    return F.when(is_number, env.cell_value(F.col("cells"), F.col("names"), header, kind)).alias(header)


def wide_rows(checked: DataFrame) -> DataFrame:
    """One row per league, season, player and team that any valid response lists.

    All families meet in one aggregation: each brings its own two columns, from the player's first row, and
    the first family that lists the player brings the name and the games. A family that is missing or at
    fault leaves its own columns null and no others.
    """
    first = F.try_element_at("sets", F.lit(1))
    valid = checked.where("valid").select(*UNIT, first.alias("s"))
    rows = valid.select(*UNIT, F.col("s.header_names").alias("names"), F.posexplode(F.arrays_zip("s.rows", "s.kinds")).alias("row", "r"))
    rows = rows.select(*UNIT, "names", "row", F.col("r.rows").alias("cells"), F.col("r.kinds").alias("kinds"))
    place = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family"))
    measures = [F.when(F.col("family") == family, F.struct(*[number(c, "double") for c in columns])).alias(family) for family, columns in FAMILIES.items()]
    cells = rows.select(
        "league_id", "season", "family", "row", number("PLAYER_ID", "bigint"), number("TEAM_ID", "bigint"), place.alias("place"), *measures,
        F.struct(
            env.cell_value(F.col("cells"), F.col("names"), "PLAYER_NAME", "string").alias("PLAYER_NAME"),
            *[number(c, "bigint") for c in ("GP", "W", "L")], number("MIN", "double"),
        ).alias("player"),
    ).where("PLAYER_ID is not null and TEAM_ID is not null")
    own = [F.min_by(family, F.when(F.col("family") == family, F.col("row"))).alias(family) for family in FAMILIES]
    wide = cells.groupBy(*KEYS).agg(F.min_by("player", F.struct("place", "row")).alias("player"), *own)
    return wide.select(*KEYS, "player.*", *[f"{family}.{c}" for family, columns in FAMILIES.items() for c in columns])


def load_tracking(responses: DataFrame, folder: str) -> None:
    """Write ``player_tracking``, partitioned by season, and ``rejected``, the units whose latest response is
    at fault, under ``folder``. An older response never replaces a rejected one."""
    checked = checked_winners(responses).persist()  # one response per unit
    sinks.write_table(wide_rows(checked), f"{folder}/player_tracking")
    rejected = checked.where("not valid").select(*UNIT, F.col("envelope_id").alias("response_id"), "fault").distinct()
    rejected.write.mode("overwrite").parquet(f"{folder}/rejected")
    checked.unpersist()


def ingest_tracking_families(spark: SparkSession, root: str) -> DataFrame:
    """Land the archived tracking responses in a new folder and return the wide table from there."""
    folder = run_folder(spark, "tracking")
    load_tracking(load(spark, root, "tracking_responses"), folder)
    stored = sinks.read_table(spark, f"{folder}/player_tracking", TABLE)
    return stored.select(*KEYS, *[c for c in stored.columns if c not in KEYS])
