"""Jobs over run telemetry: metric events, request attempts and log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators import runs as ops
from hoopline.sources.tables import load


def counter_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.counter_totals(load(spark, root, "run_events"))


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ops.duration_histogram(load(spark, root, "run_events"))


def classify_failures(spark: SparkSession, root: str) -> DataFrame:
    return ops.classify_failures(load(spark, root, "requests"))


def windowed_rates(spark: SparkSession, root: str) -> DataFrame:
    return ops.windowed_rates(load(spark, root, "run_events"))


def run_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_alerts(load(spark, root, "run_events"))


def run_traces(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_traces(load(spark, root, "log_lines"))


def request_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.request_latency_quantiles(load(spark, root, "requests"))


# ------------------------------------------------------------ restated in SQL (DuckDB)

_EVENTS = """SELECT DISTINCT ts, run_id, name, value,
  array_to_string(list_sort(list_transform(labels, lambda x: x.key || '=' || x.value)), ',') AS labels
  FROM run_events"""

COUNTER_TOTALS_SQL = f"""
WITH e AS ({_EVENTS}),
declared AS (SELECT * FROM (VALUES ('requests_total'), ('request_failures_total'), ('retries_total'),
  ('rows_written_total'), ('runs_total'), ('games_failed_total')) t(name)),
seen AS (SELECT name, labels, coalesce(sum(value) FILTER (WHERE value >= 0), 0.0) AS total,
  count(*) FILTER (WHERE value < 0) AS refused FROM e WHERE name IN (SELECT name FROM declared) GROUP BY name, labels)
SELECT * FROM seen
UNION ALL
SELECT name, '', 0.0, 0 FROM declared WHERE name NOT IN (SELECT name FROM seen)
"""

DURATION_HISTOGRAM_SQL = f"""
WITH e AS (SELECT * FROM ({_EVENTS}) WHERE name IN ('request_duration_seconds', 'run_duration_seconds')),
b AS (SELECT * FROM (VALUES (1, '0.005', 0.005), (2, '0.01', 0.01), (3, '0.025', 0.025), (4, '0.05', 0.05),
  (5, '0.1', 0.1), (6, '0.25', 0.25), (7, '0.5', 0.5), (8, '1', 1.0), (9, '2.5', 2.5), (10, '5', 5.0), (11, '10', 10.0),
  (12, '+Inf', 'inf'::DOUBLE)) t(i, le, bound)),
s AS (SELECT name, labels, sum(value) AS sum, count(*) AS count FROM e GROUP BY name, labels)
SELECT s.name, s.labels, b.le, (SELECT count(*) FROM e WHERE e.name = s.name AND e.labels = s.labels AND e.value <= b.bound)
  AS bucket_count, s.sum, s.count
FROM s, b
"""

CLASSIFY_FAILURES_SQL = """
WITH f AS (SELECT *, coalesce(error_class IN ('ReadTimeout', 'ConnectionError') OR status = 429
    OR status BETWEEN 500 AND 599, false) AS transient,
  CASE WHEN error_class = 'ReadTimeout' THEN 'timeout' WHEN status BETWEEN 500 AND 599 THEN 'http_5xx'
    ELSE 'http_4xx_non_429' END AS reason
  FROM requests WHERE error_class IS NOT NULL)
SELECT endpoint, reason, count(*) AS attempts, count(*) FILTER (WHERE transient) AS transient,
  count(*) FILTER (WHERE NOT transient OR attempt >= 5) AS final
FROM f GROUP BY endpoint, reason
"""

WINDOWED_RATES_SQL = """
WITH e AS (SELECT DISTINCT ts, run_id, name, value, labels,
    list_extract(list_transform(list_filter(labels, lambda x: x.key = 'endpoint'), lambda x: x.value), 1) AS endpoint
  FROM run_events WHERE name IN ('requests_total', 'retries_total') AND value >= 0),
w AS (SELECT * FROM (VALUES ('5m', 300), ('1h', 3600), ('24h', 86400)) t(wname, secs)),
x AS (SELECT w.wname, w.secs, to_timestamp(floor(epoch(e.ts) / w.secs) * w.secs) AS window_start, e.* FROM e, w)
SELECT wname AS "window", window_start, endpoint, coalesce(sum(value) FILTER (WHERE name = 'requests_total'), 0.0) AS requests,
  coalesce(sum(value) FILTER (WHERE name = 'retries_total'), 0.0) AS retries,
  coalesce(sum(value) FILTER (WHERE name = 'requests_total'), 0.0) / any_value(secs) AS request_rate,
  coalesce(sum(value) FILTER (WHERE name = 'retries_total'), 0.0) / any_value(secs) AS retry_rate,
  (coalesce(sum(value) FILTER (WHERE name = 'retries_total'), 0.0) / any_value(secs))
    / greatest(coalesce(sum(value) FILTER (WHERE name = 'requests_total'), 0.0) / any_value(secs), 1.0) AS retry_ratio
FROM x GROUP BY wname, window_start, endpoint
"""

RUN_TRACES_SQL = r"""
WITH p AS (SELECT regexp_extract(line, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}) (DEBUG|INFO|WARNING|ERROR|CRITICAL) corr=([^ ]+) ([^ ]+) (.*)$',
    ['ts', 'level', 'run_id', 'logger', 'message']) AS m FROM log_lines
  WHERE regexp_matches(line, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}) (DEBUG|INFO|WARNING|ERROR|CRITICAL) corr=([^ ]+) ([^ ]+) (.*)$'))
SELECT m.run_id AS run_id, min(TRY_CAST(m.ts AS TIMESTAMP)) AS first_ts, max(TRY_CAST(m.ts AS TIMESTAMP)) AS last_ts,
  count(*) AS lines, count(*) FILTER (WHERE m.level = 'WARNING') AS warnings,
  count(*) FILTER (WHERE m.level IN ('ERROR', 'CRITICAL')) AS errors,
  count(*) FILTER (WHERE starts_with(m.message, 'game ') AND contains(m.message, ' failed')) AS failed_games
FROM p WHERE TRY_CAST(m.ts AS TIMESTAMP) IS NOT NULL GROUP BY m.run_id
"""
