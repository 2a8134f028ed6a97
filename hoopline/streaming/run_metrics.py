"""Streaming run metrics: live counter totals and 5-minute request rates.

Events are read from Parquet files landing in a folder. Exact repeats are
dropped by Structured Streaming's de-duplication state, and the aggregates
are kept in the state store without a watermark, so an event counts however
late it arrives. Both queries write their complete result table on every
trigger and resume from their checkpoints after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.names import label_string, label_value
from hoopline.operators.runs import COUNTERS
from hoopline.sources import sinks
from hoopline.sources.tables import SCHEMAS

EVENT_SCHEMA = SCHEMAS["run_events"]


def _events(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    ev = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    ev = ev.withColumn("endpoint", label_value("labels", "endpoint")).withColumn("labels_text", label_string("labels"))
    return ev.drop("labels").dropDuplicates(["ts", "run_id", "name", "labels_text", "value"])


def _write_complete(agg: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool):
    def sink(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_dir)

    w = agg.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_counter_totals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True):
    ev = _events(spark, source_dir, files_per_batch).where(F.col("name").isin(COUNTERS))
    agg = ev.groupBy("name", F.col("labels_text").alias("labels")).agg(
        F.coalesce(F.sum(F.when(F.col("value") >= 0, F.col("value"))), F.lit(0.0)).alias("total"),
        F.count_if(F.col("value") < 0).alias("refused"))
    return _write_complete(agg, out_dir, checkpoint_dir, available_now)


def counter_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stream's current totals, plus declared counters that have no event yet."""
    seen = sinks.read_table(spark, out_dir, "name string, labels string, total double, refused bigint")
    declared = spark.createDataFrame([(n,) for n in COUNTERS], "name string")
    unseen = declared.join(seen.select("name").distinct(), "name", "left_anti").select(
        "name", F.lit("").alias("labels"), F.lit(0.0).alias("total"), F.lit(0).cast("bigint").alias("refused"))
    return seen.unionByName(unseen)


def start_windowed_rates(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True):
    ev = _events(spark, source_dir, files_per_batch).where(
        F.col("name").isin("requests_total", "retries_total") & (F.col("value") >= 0))
    agg = ev.groupBy(F.window("ts", "5 minutes").alias("w"), "endpoint").agg(
        F.coalesce(F.sum(F.when(F.col("name") == "requests_total", F.col("value"))), F.lit(0.0)).alias("requests"),
        F.coalesce(F.sum(F.when(F.col("name") == "retries_total", F.col("value"))), F.lit(0.0)).alias("retries"))
    agg = agg.select(F.col("w.start").alias("window_start"), "endpoint", "requests", "retries")
    return _write_complete(agg, out_dir, checkpoint_dir, available_now)


def windowed_rates_result(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = sinks.read_table(spark, out_dir, "window_start timestamp, endpoint string, requests double, retries double")
    return rows.select(
        "window_start", "endpoint", "requests", "retries", (F.col("requests") / 300.0).alias("request_rate"),
        (F.col("retries") / 300.0).alias("retry_rate"),
    ).withColumn("retry_ratio", F.col("retry_rate") / F.greatest(F.col("request_rate"), F.lit(1.0)))
