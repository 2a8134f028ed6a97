"""Sinks: CSV round trips keep text exactly; partitioned writes replace only their seasons."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hoopline.sources import sinks
from hoopline.sources.tables import SCHEMAS, load

# Made-up text with the characters a CSV writer must protect.
AWKWARD = [
    ("0022400001", "Zoë Ärnlund", "plain"),
    ("0000000007", "O'Neil, Jr.", 'says "hi"'),
    ("0022400003", "  spaced  ", "line one\nline two"),
    ("0022400004", "Café", ""),
    ("0022400005", None, None),
]


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame(AWKWARD, "game_id string, name string, note string")
    folder = tempfile.mkdtemp(prefix="hoopline-csv-")
    path = sinks.write_csv(df, folder, "games")
    assert os.path.basename(path) == "games.csv"
    back = sinks.read_csv_table(spark, path, "game_id string, name string, note string").collect()
    expected = [(a, b or None, c or None) for a, b, c in AWKWARD]
    assert Counter(tuple(r) for r in back) == Counter(expected)


def test_csv_replaces_earlier_file_and_writes_header_for_empty(spark):
    folder = tempfile.mkdtemp(prefix="hoopline-csv-")
    df = spark.createDataFrame(AWKWARD, "game_id string, name string, note string")
    sinks.write_csv(df, folder, "games")
    path = sinks.write_csv(df.where(F.lit(False)), folder, "games")
    assert sinks.read_csv_table(spark, path, "game_id string, name string, note string").count() == 0
    with open(path.replace("file:", ""), encoding="utf-8") as fh:
        assert fh.readline().strip() == "game_id,name,note"
    assert sinks.read_csv_table(spark, os.path.join(folder, "missing.csv"), "a string").count() == 0


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "a\\b"])
def test_unsafe_names_refused(spark, name):
    with pytest.raises(ValueError):
        sinks.write_csv(spark.createDataFrame([(1,)], "a int"), tempfile.mkdtemp(), name)


def test_nested_columns_refused_by_name(spark):
    df = spark.createDataFrame([(1, {"a": 1}, [1])], "player_id int, stats map<string,int>, roster array<int>")
    with pytest.raises(sinks.FlatTableError, match="stats, roster"):
        sinks.write_csv(df, tempfile.mkdtemp(), "games")


def test_csv_round_trip_of_box_scores(spark, odd_dir):
    box = load(spark, odd_dir, "box_scores")
    path = sinks.write_csv(box, tempfile.mkdtemp(prefix="hoopline-csv-"), "games")
    back = sinks.read_csv_table(spark, path, SCHEMAS["box_scores"])
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in box.dtypes]
    assert Counter(tuple(r) for r in box.select(norm).collect()) == Counter(tuple(r) for r in back.collect())


def test_partitioned_write_replaces_only_its_seasons(spark, small_dir):
    plays = load(spark, small_dir, "plays")
    path = os.path.join(tempfile.mkdtemp(prefix="hoopline-tbl-"), "play_by_play")
    sinks.write_table(plays, path)
    season = plays.select("season").first()[0]
    sinks.write_table(plays.where(F.col("season") == season), path)
    back = sinks.read_table(spark, path, SCHEMAS["plays"]).select(*plays.columns)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in plays.collect())


def test_the_writer_of_a_single_file_reads_stored_columns_not_shuffled_rows(spark, tmp_path):
    df = spark.range(0, 1000, 1, 8).selectExpr("id", "concat('name ', id % 7) name")
    one = sinks.in_one_task(df, str(tmp_path / "rows"))
    assert one.rdd.getNumPartitions() == 1 and "Exchange" not in one._jdf.queryExecution().executedPlan().toString()
    assert len(one.inputFiles()) == 8 and sorted(one.collect()) == sorted(df.collect())
    sinks.write_csv(df, str(tmp_path / "out"), "names")
    assert [p.name for p in (tmp_path / "out").iterdir() if not p.name.startswith(".")] == ["names.csv"]


def test_a_large_csv_is_read_in_parts_unless_its_texts_hold_line_breaks(spark, tmp_path):
    """Made-up texts with quotes, blanks and line breaks."""
    plain = spark.range(2000).selectExpr("cast(id as string) id", """concat(' "', id, '", ') text""")
    schema = "id string, text string"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        for name, extra, parts in (("plain", [], True), ("breaks", [("a", "one\ntwo"), ("b", "one\rtwo")], False)):
            df = plain.unionByName(spark.createDataFrame(extra, schema))
            back = sinks.read_csv_table(spark, sinks.write_csv(df, str(tmp_path), name), schema)
            assert (back.rdd.getNumPartitions() > 1) == parts
            assert sorted(map(tuple, back.where("text not like 'one%'").collect())) == sorted(map(tuple, plain.collect()))
            assert back.where("text = 'one\\ntwo'").count() == (not parts)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
