"""Rows that disagree or are garbled never multiply, lose or stop a result."""

from __future__ import annotations

from hoopline.plans import loads, stats, storage
from hoopline.operators.ledger import manifest_rows
from hoopline.operators.runs import run_traces
from hoopline.sources.tables import load


def test_joined_facts_keep_one_row_per_line(spark, odd_dir):
    lines = storage.pad_ids(spark, odd_dir)  # the padded form of every stored ID
    box = load(spark, odd_dir, "box_scores").join(lines, "game_id").drop("game_id").distinct()
    assert stats.enrich_facts(spark, odd_dir).count() == box.count()
    assert stats.player_game_log(spark, odd_dir).count() == box.where("min is not null").count()
    merged = stats.merge_measures(spark, odd_dir)
    assert merged.count() == merged.select("game_id", "player_id").distinct().count()


def test_every_checked_game_has_an_id(spark, odd_dir):
    assert loads.isolate_failures(spark, odd_dir).where("game_id is null").count() == 0


def test_impossible_log_dates_are_ignored(spark):
    # made-up log lines
    text = ["2024-13-45T00:00:00 INFO corr=r1 load begun", "2024-01-05T00:00:00 ERROR corr=r1 load ended"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(text)], "file string, line_no bigint, line string")
    assert [(r.run_id, r.lines, r.errors) for r in run_traces(lines).collect()] == [("r1", 1, 1)]


def test_manifest_with_text_after_its_object_is_ignored(spark):
    # made-up manifests; the second is malformed
    good = '{"games": {"0022400001": "2024-01-05T00:00:00"}}'
    files = spark.createDataFrame([("a", good), ("b", good + " }")], "path string, body string")
    assert [r.path for r in manifest_rows(files).collect()] == ["a"]
