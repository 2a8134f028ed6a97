"""Manifests that one VARIANT cannot hold give the same rows as smaller ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from hoopline.operators import ledger
from hoopline.sources.tables import load


def test_plain_maps_give_the_rows_of_parsed_manifests(spark, small_dir, odd_dir):
    """Leaving out the parsed form makes every manifest take the way of the large ones."""
    made_up = spark.createDataFrame([
        ("a", '{"games": {"1": "2024-06-26T10:00:00Z", "2": 5, "3": null, "4": {"x": 1}}, "teams": 7, "empty": {}, "list": ["2024-06-26T10:00:00Z"]}'),
        ("b", '{"games": {"1": "2024-06-26T10:00:00Z"}} more'), ("c", "[1]"), ("d", "null"), ("e", " "), ("f", None), ("g", "{'games': {}}"),
    ], "path string, body string")
    stored = [load(spark, folder, "manifests").select("path", "body").distinct() for folder in (small_dir, odd_dir)]
    for manifests in [made_up, *stored]:
        usual = ledger.manifest_rows(manifests)
        in_parts = ledger._ledger_rows(manifests.withColumn("doc", F.expr("parse_json(null)")), large=0)
        assert usual.count() and sorted(map(str, usual.collect())) == sorted(map(str, in_parts.collect()))
