"""Streaming games load: keep games and play_by_play current as responses arrive.

Responses are parsed once, when they arrive, and stored by micro-batch. What
each game's status should be follows from narrow columns of the stored
responses and schedule listings; a batch compares that with what earlier
batches decided and touches only games where the two differ:

1. the batch's responses and listings are stored in folders of its own,
2. rows of games that became complete, or were fetched again, are written and
   those of games that are no longer good are dropped,
3. the decisions are stored, which marks the loaded games in the ledger.

Every step replaces what the same batch wrote before, so a stop between any
two of them is mended when the batch runs again. A game with one half waits
for the other: it is neither marked nor quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.columns import pad_game_id
from hoopline.operators import envelopes as env
from hoopline.operators import ledger as L
from hoopline.plans import loads
from hoopline.plans.landing import game_listing
from hoopline.plans.loads import Warehouse
from hoopline.sources import sinks
from hoopline.sources.tables import SCHEMAS

ARCHIVE_SCHEMA = SCHEMAS["envelopes"]


def _folder(wh: Warehouse, name: str) -> str:
    return f"{wh.root.rstrip('/')}/stream/{name}"


def schedule_listings(batch: DataFrame) -> DataFrame:
    """A row per schedule response and game that it lists; game_id is null if it lists none."""
    fetched = batch.where(F.col("endpoint") == loads.SCHEDULE_ENDPOINT)
    games = game_listing(env.parse_envelopes(fetched)).select("envelope_id", pad_game_id("game_id").alias("game_id"))
    return fetched.select("envelope_id", "season", "fetched_at").distinct().join(games, "envelope_id", "left")


def games_now(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The plan for every game that the arrived responses list and the given ledger leaves open."""
    listings = spark.read.parquet(_folder(wh, "listings"))
    latest = listings.groupBy("season").agg(F.max(F.struct("fetched_at", "envelope_id")).alias("w"))
    listed = listings.join(latest.select("w.envelope_id"), "envelope_id", "left_semi").where("game_id is not null")
    listed = listed.groupBy("game_id").agg(F.min("season").alias("season"))
    pending = L.pending_padded(listed, "game_id", wh.given_ledger(spark), "games")
    return loads.game_plan(pending, spark.read.parquet(_folder(wh, "responses")))


def changed_games(now: DataFrame, before: DataFrame) -> DataFrame:
    """Games of ``now`` that are not as decided ``before``; games that are no longer listed come as 'dropped'."""
    what = ["season", "status", "reason", "box_key", "plays_key"]
    old = before.select("game_id", F.struct(*what).alias("old"))
    both = now.withColumn("new", F.struct(*what)).join(old, "game_id", "full")
    changed = both.where(~F.col("new").eqNullSafe(F.col("old")) & ~(F.col("new").isNull() & (F.col("old.status") == "dropped")))
    return changed.withColumn("status", F.coalesce("status", F.lit("dropped"))).drop("new", "old")


def process_batch(spark: SparkSession, wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch of responses, then bring the games it affects up to date."""
    own = f"batch_id={batch_id}"
    loads.game_responses(env.spread(batch)).write.mode("overwrite").parquet(f"{_folder(wh, 'responses')}/{own}")
    schedule_listings(batch).write.mode("overwrite").parquet(f"{_folder(wh, 'listings')}/{own}")
    before = loads.latest_decisions(wh.decisions(spark).where(F.col("batch_id") < batch_id))
    plan = sinks.stored(changed_games(games_now(spark, wh), before), wh.work("stream-plan"))
    responses = spark.read.parquet(_folder(wh, "responses"))
    taken = plan.select(F.explode(F.array("box_key", "plays_key")).alias("row_key"))
    arrived = [r[0] for r in responses.join(taken, "row_key", "left_semi").select("batch_id").distinct().collect()]
    loads.write_games(spark, wh, plan, responses.where(F.col("batch_id").isin(arrived)), plan.select("game_id"))
    decisions = plan.select("game_id", "season", "status", "reason", "box_key", "plays_key", "waiting", F.lit(loads.now_utc()).alias("at"))
    decisions.write.mode("overwrite").parquet(f"{wh.decisions_path}/{own}")


def start(spark: SparkSession, source_dir: str, warehouse_root: str, checkpoint_dir: str, files_per_batch: int = 1,
          available_now: bool = True):
    """Start the stream over Parquet files landing in ``source_dir``; returns the StreamingQuery."""
    wh = Warehouse(warehouse_root)
    stream = (
        spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, wh, df, bid)).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_status(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Status of every open game as of the last batch; a game whose other half never came is failed."""
    plan = games_now(spark, Warehouse(warehouse_root))
    return plan.select("season", "game_id", "status", "reason", "box_rows", "play_rows")


def quarantined(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """season, game_id, reason and time of the games whose two responses have come but are not both valid."""
    latest = loads.latest_decisions(Warehouse(warehouse_root).decisions(spark))
    return latest.where((F.col("status") == "failed") & ~F.col("waiting")).select("season", "game_id", "reason", "at")


def stream_ingest(spark: SparkSession, source_dir: str, warehouse_root: str, checkpoint_dir: str) -> DataFrame:
    """Consume everything available in ``source_dir`` and return the games' latest status."""
    q = start(spark, source_dir, warehouse_root, checkpoint_dir)
    q.awaitTermination()
    return current_status(spark, warehouse_root)
