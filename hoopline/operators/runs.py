"""Analytics over the loader's own runs: counters, histograms, rates, alerts, logs.

Metric events are rows ``(ts, run_id, name, labels, value)``; every metric
is a grouped aggregation with map-side partial aggregation, and time windows
are Spark's tumbling ``window`` (aligned to the epoch, hence to 00:00 UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.names import label_string, label_value

COUNTERS = [
    "requests_total", "request_failures_total", "retries_total", "rows_written_total", "runs_total",
    "games_failed_total",
]
HISTOGRAMS = ["request_duration_seconds", "run_duration_seconds"]
# Default upper bounds of the duration buckets, as printed, then +Inf.
BUCKET_BOUNDS = ["0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10", "+Inf"]
TRANSIENT_ERRORS = ["ReadTimeout", "ConnectionError"]
MAX_ATTEMPTS = 5
WINDOWS = [("5m", "5 minutes", 300), ("1h", "1 hour", 3600), ("24h", "24 hours", 86400)]


def unique_events(run_events: DataFrame) -> DataFrame:
    """Exact repeated events once; labels as canonical text."""
    return run_events.withColumn("labels_text", label_string("labels")).drop("labels").distinct()


def counter_totals(run_events: DataFrame, names=COUNTERS) -> DataFrame:
    """Per counter (name, label set): sum of non-negative increments and refused negatives.

    A declared counter with no events gets one row with empty labels and zeros.
    """
    ev = unique_events(run_events).where(F.col("name").isin(list(names)))
    seen = ev.groupBy("name", F.col("labels_text").alias("labels")).agg(
        F.coalesce(F.sum(F.when(F.col("value") >= 0, F.col("value"))), F.lit(0.0)).alias("total"),
        F.count_if(F.col("value") < 0).alias("refused"),
    )
    spark = run_events.sparkSession
    declared = spark.createDataFrame([(n,) for n in names], "name string")
    unseen = declared.join(ev.select("name").distinct(), "name", "left_anti").select(
        "name", F.lit("").alias("labels"), F.lit(0.0).alias("total"), F.lit(0).cast("bigint").alias("refused"))
    return seen.unionByName(unseen)


def duration_histogram(run_events: DataFrame, names=HISTOGRAMS) -> DataFrame:
    """Cumulative bucket counts per histogram series, with its sum and count on every row."""
    ev = unique_events(run_events).where(F.col("name").isin(list(names)))
    counts = [
        F.count_if(F.col("value") <= float(b)).alias(f"b{i}") if b != "+Inf" else F.count(F.lit(1)).alias(f"b{i}")
        for i, b in enumerate(BUCKET_BOUNDS)
    ]
    agg = ev.groupBy("name", F.col("labels_text").alias("labels")).agg(
        *counts, F.sum("value").alias("sum"), F.count(F.lit(1)).alias("count"))
    buckets = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"b{i}").alias("bucket_count")) for i, b in enumerate(BUCKET_BOUNDS)])
    return agg.select("name", "labels", F.explode(buckets).alias("b"), "sum", "count").select(
        "name", "labels", "b.le", "b.bucket_count", "sum", "count")


def classify_failures(requests: DataFrame) -> DataFrame:
    """Failed attempts per (endpoint, reason), with transient and final counts."""
    failed = requests.where(F.col("error_class").isNotNull())
    status = F.col("status")
    transient = F.col("error_class").isin(TRANSIENT_ERRORS) | (status == 429) | status.between(500, 599)
    transient = F.coalesce(transient, F.lit(False))
    reason = (
        F.when(F.col("error_class") == "ReadTimeout", "timeout")
        .when(F.coalesce(status.between(500, 599), F.lit(False)), "http_5xx")
        .otherwise("http_4xx_non_429")
    )
    final = ~transient | (F.col("attempt") >= MAX_ATTEMPTS)
    return failed.groupBy("endpoint", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(transient).alias("transient"), F.count_if(final).alias("final"))


def _request_counters(run_events: DataFrame) -> DataFrame:
    ev = unique_events(run_events.withColumn("endpoint", label_value("labels", "endpoint")))
    return ev.where(F.col("name").isin("requests_total", "retries_total") & (F.col("value") >= 0))


def windowed_rates(run_events: DataFrame) -> DataFrame:
    """Request and retry rates per endpoint over 5-minute, 1-hour and 24-hour tumbling windows.

    Each counter event is exploded into its three windows, so one scan and
    one aggregation serve all sizes.
    """
    counters = _request_counters(run_events)
    micros = F.unix_micros("ts")
    spans = F.array(*[
        F.struct(F.lit(label).alias("window"), F.lit(float(secs)).alias("secs"),
                 F.timestamp_micros(micros - F.pmod(micros, F.lit(secs * 1_000_000))).alias("window_start"))
        for label, _, secs in WINDOWS
    ])
    exploded = counters.select("endpoint", "name", "value", F.explode(spans).alias("w"))
    agg = exploded.groupBy(F.col("w.window").alias("window"), F.col("w.window_start").alias("window_start"), "endpoint").agg(
        F.first("w.secs").alias("_secs"),
        F.coalesce(F.sum(F.when(F.col("name") == "requests_total", F.col("value"))), F.lit(0.0)).alias("requests"),
        F.coalesce(F.sum(F.when(F.col("name") == "retries_total", F.col("value"))), F.lit(0.0)).alias("retries"),
    )
    return agg.select(
        "window", "window_start", "endpoint", "requests", "retries",
        (F.col("requests") / F.col("_secs")).alias("request_rate"), (F.col("retries") / F.col("_secs")).alias("retry_rate"),
    ).withColumn("retry_ratio", F.col("retry_rate") / F.greatest(F.col("request_rate"), F.lit(1.0)))


def _window_start(seconds: int) -> F.Column:
    micros = F.unix_micros("ts")
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def run_alerts(run_events: DataFrame) -> DataFrame:
    """Every (alert, window, run) in which one of the six operator rules fires.

    The four rules over all runs come from one aggregation: each relevant
    event is exploded into the (rule, window) it feeds. The two silence rules
    compare each run's windows with that run's events.
    """
    ev = unique_events(run_events).where(F.col("value") >= 0)
    ev = ev.withColumn("outcome", F.regexp_extract("labels_text", r"(?:^|,)outcome=([^,]*)", 1))
    name, value = F.col("name"), F.col("value")
    feeds = F.array(
        F.when(name == "request_failures_total",
               F.struct(F.lit("NoPermanentFailures").alias("alert"), _window_start(86400).alias("w"), value.alias("v"),
                        F.lit(0.0).alias("r"))),
        F.when(name == "games_failed_total",
               F.struct(F.lit("GamesFailedBurst").alias("alert"), _window_start(3600).alias("w"), value.alias("v"),
                        F.lit(0.0).alias("r"))),
        F.when(name.isin("requests_total", "retries_total"),
               F.struct(F.lit("RetryPressureHigh").alias("alert"), _window_start(300).alias("w"),
                        F.when(name == "requests_total", value).otherwise(0.0).alias("v"),
                        F.when(name == "retries_total", value).otherwise(0.0).alias("r"))),
        F.when((name == "runs_total") & (F.col("outcome") == "error"),
               F.struct(F.lit("PipelineErrorOutcome").alias("alert"), _window_start(86400).alias("w"), value.alias("v"),
                        F.lit(0.0).alias("r"))),
    )
    fed = ev.select(F.explode(F.filter(feeds, lambda x: x.isNotNull())).alias("f")).select("f.*")
    sums = fed.groupBy("alert", "w").agg(F.sum("v").alias("v"), F.sum("r").alias("r"), F.count(F.lit(1)).alias("n"))
    fires = (
        ((F.col("alert") == "NoPermanentFailures") & (F.col("v") > 0))
        | ((F.col("alert") == "GamesFailedBurst") & (F.col("v") > 10))
        | ((F.col("alert") == "RetryPressureHigh") & ((F.col("r") / 300.0) / F.greatest(F.col("v") / 300.0, F.lit(1.0)) > 0.2))
        | ((F.col("alert") == "PipelineErrorOutcome") & (F.col("n") > 0))
    )
    global_rules = sums.where(fires).select("alert", F.col("w").alias("window_start"), F.lit(None).cast("string").alias("run_id"))
    silence = _silent_windows(ev, "requests_total", "ZeroRequests", 600).unionByName(
        _silent_windows(ev, "rows_written_total", "ZeroRowsWritten", 3600))
    return global_rules.unionByName(silence)


def _silent_windows(ev: DataFrame, name: str, alert: str, seconds: int) -> DataFrame:
    """Windows of ``seconds`` lying wholly inside a run's active span with no ``name`` event of that run.

    A run's candidate windows are generated with ``sequence`` over its span;
    the span of one run is bounded by its duration, not by the data.
    """
    span = ev.groupBy("run_id").agg(F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    e0 = F.ceil(F.unix_micros("t0") / F.lit(seconds * 1_000_000)).cast("bigint")
    e1 = (F.floor(F.unix_micros("t1") / F.lit(seconds * 1_000_000)) - 1).cast("bigint")
    windows = span.where(e1 >= e0).select("run_id", F.explode(F.sequence(e0, e1)).alias("k"))
    hits = ev.where(F.col("name") == name).select(
        "run_id", F.floor(F.unix_micros("ts") / F.lit(seconds * 1_000_000)).cast("bigint").alias("k")).distinct()
    silent = windows.join(hits, ["run_id", "k"], "left_anti")
    return silent.select(F.lit(alert).alias("alert"), F.timestamp_micros(F.col("k") * F.lit(seconds * 1_000_000)).alias("window_start"),
                         "run_id")


LOG_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}) (DEBUG|INFO|WARNING|ERROR|CRITICAL) corr=([^ ]+) ([^ ]+) (.*)$"


def run_traces(log_lines: DataFrame) -> DataFrame:
    """Per correlation ID: first and last time, lines, warnings, errors and failed-game lines."""
    parsed = log_lines.where(F.col("line").rlike(LOG_PATTERN)).select(
        # Log times are UTC whatever the session time zone.
        F.try_to_timestamp(F.concat(F.regexp_extract("line", LOG_PATTERN, 1), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")).alias("ts"),
        F.regexp_extract("line", LOG_PATTERN, 2).alias("level"),
        F.regexp_extract("line", LOG_PATTERN, 3).alias("run_id"),
        F.regexp_extract("line", LOG_PATTERN, 5).alias("message"),
    ).where(F.col("ts").isNotNull())
    return parsed.groupBy("run_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("level") == "WARNING").alias("warnings"),
        F.count_if(F.col("level").isin("ERROR", "CRITICAL")).alias("errors"),
        F.count_if(F.col("message").startswith("game ") & F.col("message").contains(" failed")).alias("failed_games"),
    )


def request_latency_quantiles(requests: DataFrame, qs=(0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles per endpoint over every attempt."""
    agg = requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("duration_s", list(qs), accuracy).alias("_qs"))
    z = agg.select("endpoint", "n", F.posexplode("_qs").alias("_i", "duration_q"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return z.select("endpoint", F.element_at(qarr, (F.col("_i") + 1).cast("int")).alias("q"), "n", "duration_q")

