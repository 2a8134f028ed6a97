"""Live scores: the current score, clock and state of every game from a stream of play-by-play events.

Events are read from Parquet files landing in a folder. The state store keeps one row per game: its latest
event, the event numbers seen and the scoring events, so repeated and late events change nothing that they
should not, and the state takes a few bytes for an event instead of a row. A trigger writes only the games that its events touched, into a folder named
by the batch; a batch that runs again after a restart replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopline.functions.columns import pad_game_id
from hoopline.sources.tables import SCHEMAS

SCORES = (
    "season string, game_id string, home_score bigint, away_score bigint, events bigint, period bigint, pctimestring string, is_final boolean"
)


def scores(events: DataFrame) -> DataFrame:
    """One row per game from its events, streamed or stored; repeated events count once."""
    scored = F.col("is_home").isNotNull() & (F.col("pts") != 0)
    games = events.groupBy("game_id").agg(
        F.max("season").alias("season"), F.max(F.struct("eventnum", "period", "pctimestring", "kind")).alias("last"),
        F.size(F.collect_set("eventnum")).cast("bigint").alias("events"),
        F.array_sort(F.collect_set(F.when(scored, F.struct("eventnum", "is_home", "pts")))).alias("scored"),
    )
    # Copies of an event that differ in their points stand side by side; the first one counts.
    first = lambda e, i: (i == 0) | ~e["eventnum"].eqNullSafe(F.get("scored", i - 1)["eventnum"])
    games = games.withColumn("points", F.filter("scored", first))
    points = lambda home: F.aggregate("points", F.lit(0).cast("bigint"), lambda total, e: total + F.when(e["is_home"] == F.lit(home), e["pts"]).otherwise(0))
    games = games.withColumn("home_score", points(True)).withColumn("away_score", points(False))
    ended = (F.col("last.kind") == "period_end") & (F.col("last.period") >= 4) & (F.col("home_score") != F.col("away_score"))
    return games.select("season", "game_id", "home_score", "away_score", "events", "last.period", "last.pctimestring", F.coalesce(ended, F.lit(False)).alias("is_final"))


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
          available_now: bool = True) -> StreamingQuery:
    """Follow the events landing in ``source_dir``; restarted with its checkpoint, it goes on where it was."""
    plays = spark.readStream.schema(SCHEMAS["plays"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    events = plays.withColumn("game_id", pad_game_id("game_id"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/batch={batch}")

    query = scores(events).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (query.trigger(availableNow=True) if available_now else query.trigger(processingTime="5 seconds")).start()


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest row of every game."""
    rows = spark.read.schema(f"{SCORES}, batch bigint").parquet(out_dir)
    latest = rows.groupBy("game_id").agg(F.max_by(F.struct("*"), "batch").alias("row"))
    return latest.select("row.*").drop("batch")
