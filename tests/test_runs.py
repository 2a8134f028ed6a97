"""Run analytics: histogram laws, failure classes, alert windows and log traces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hoopline.operators import runs
from hoopline.sources.tables import load

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)
EVENT_SCHEMA = "ts timestamp, run_id string, name string, labels array<struct<key: string, value: string>>, value double"


def test_histogram_laws(spark, odd_dir):
    h = runs.duration_histogram(load(spark, odd_dir, "run_events")).toPandas()
    for _, g in h.groupby(["name", "labels"]):
        assert len(g) == 12
        counts = list(g.bucket_count)
        assert counts == sorted(counts) and counts[-1] == g["count"].iloc[0]


def test_counter_labels_ignore_order_and_negatives_are_refused(spark):
    # Invented metric events.
    ev = [
        (T0, "r1", "rows_written_total", [("pipeline", "games"), ("artifact", "games")], 5.0),
        (T0, "r1", "rows_written_total", [("artifact", "games"), ("pipeline", "games")], 2.0),
        (T0, "r1", "rows_written_total", [("artifact", "games"), ("pipeline", "games")], 2.0),
        (T0 + dt.timedelta(seconds=1), "r1", "rows_written_total", [("pipeline", "games"), ("artifact", "games")], -3.0),
    ]
    df = spark.createDataFrame(ev, EVENT_SCHEMA)
    out = {(r["name"], r["labels"]): (r["total"], r["refused"]) for r in runs.counter_totals(df).collect()}
    assert out[("rows_written_total", "artifact=games,pipeline=games")] == (7.0, 1)
    assert out[("requests_total", "")] == (0.0, 0)


def test_failure_classes(spark):
    # Invented request attempts.
    rows = [("a", "r", T0, "ep", 1, None, "ReadTimeout", 1.0), ("b", "r", T0, "ep", 5, 503, "HTTPError", 1.0),
            ("c", "r", T0, "ep", 2, 429, "HTTPError", 1.0), ("d", "r", T0, "ep", 1, None, "ConnectionError", 1.0),
            ("e", "r", T0, "ep", 1, 404, "HTTPError", 1.0), ("f", "r", T0, "ep", 1, 200, None, 1.0)]
    df = spark.createDataFrame(rows, "request_id string, run_id string, ts timestamp, endpoint string, attempt bigint, "
                                     "status bigint, error_class string, duration_s double")
    out = {r["reason"]: (r["attempts"], r["transient"], r["final"]) for r in runs.classify_failures(df).collect()}
    assert out == {"timeout": (1, 1, 0), "http_5xx": (1, 1, 1), "http_4xx_non_429": (3, 2, 1)}


def test_silent_windows_and_bursts(spark):
    # An invented run active for 35 minutes with requests only at both ends.
    ev = [(T0 + dt.timedelta(minutes=m), "run1", "requests_total", [("endpoint", "x")], 1.0) for m in (0, 35)]
    ev += [(T0 + dt.timedelta(minutes=1, seconds=s), "run1", "games_failed_total", [("reason", "KeyError")], 1.0)
           for s in range(11)]
    ev += [(T0 + dt.timedelta(minutes=2), "run1", "retries_total", [("endpoint", "x")], 61.0)]
    df = spark.createDataFrame(ev, EVENT_SCHEMA)
    alerts = runs.run_alerts(df).toPandas()
    zero = sorted(alerts[alerts.alert == "ZeroRequests"].window_start.dt.strftime("%H:%M"))
    assert zero == ["10:10", "10:20"]
    assert (alerts.alert == "GamesFailedBurst").sum() == 1 and (alerts.alert == "RetryPressureHigh").sum() == 1
    assert alerts[alerts.alert.isin(["GamesFailedBurst", "RetryPressureHigh"])].run_id.isna().all()


def test_windowed_rates_windows(spark, small_dir):
    w = runs.windowed_rates(load(spark, small_dir, "run_events"))
    sizes = {"5m": 300, "1h": 3600, "24h": 86400}
    for r in w.collect():
        secs = sizes[r["window"]]
        assert int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()) % secs == 0
        assert abs(r["request_rate"] * secs - r["requests"]) < 1e-9
    totals = w.groupBy("window").agg(F.sum("requests")).collect()
    assert len({round(t[1], 6) for t in totals}) == 1


def test_log_traces_ignore_garbled_lines(spark):
    # Invented log lines.
    lines = [("f", 1, "2024-03-01T10:00:00 INFO corr=abc runner run started"),
             ("f", 2, "Traceback (most recent call last):"),
             ("f", 3, "2024-03-01T10:00:05 ERROR corr=abc games game 0022400001 failed: KeyError"),
             ("f", 4, "2024-03-01T10:00:09 WARNING corr=abc client slow"),
             ("f", 5, "2024-03-01T10:00:10 NOTICE corr=abc x y")]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    (r,) = runs.run_traces(df).collect()
    assert (r["lines"], r["warnings"], r["errors"], r["failed_games"]) == (3, 1, 1, 1)
    assert r["last_ts"] - r["first_ts"] == dt.timedelta(seconds=9)
