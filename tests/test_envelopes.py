"""Response parsing, validation and binding on small invented responses.

All bodies below are made up for the tests; they imitate the shapes the
statistics service returns, including damaged ones.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from hoopline.operators import envelopes as env
from hoopline.plans import loads
from hoopline.plans.landing import game_listing

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def body(sets=None, key="resultSets", extra=None):
    doc = {"resource": "x", "parameters": {}}
    if sets is not None:
        doc[key] = sets
    doc.update(extra or {})
    return json.dumps(doc)


def rs(name, headers, rows):
    return {"name": name, "headers": headers, "rowSet": rows}


#: A sound response, made up for the tests.
SOUND = {
    "resource": "x",
    "parameters": {},
    "resultSets": [
        rs("ShotZones", ["GAME_ID", "ZONE", "MADE"], [["0022400007", "rim", 11], ["0022400007", "corner", 3], ["0022400007", "{}", 0]]),
        rs("HustleTotals", ["GAME_ID", "SCREENS", "DEFLECTIONS"], [["0022400007", 9, 4.5]]),
    ],
}


def changed(change):
    """The sound response after ``change`` has altered a copy of it, as text."""
    doc = copy.deepcopy(SOUND)
    change(doc, doc["resultSets"])
    return json.dumps(doc)


#: For each case: the body and the first fault it must be reported with (fault, set, row).
CASES = {
    "sound": (changed(lambda doc, sets: None), (None, None, None)),
    "no_rows": (changed(lambda doc, sets: sets[0].update(rowSet=[])), (None, None, None)),
    "one_set_as_object": (changed(lambda doc, sets: doc.update(resultSet=doc.pop("resultSets")[1])), (None, None, None)),
    "same_name_thrice": (changed(lambda doc, sets: sets.extend([sets[1], sets[1]])), (None, None, None)),
    "strays_between_sets": (changed(lambda doc, sets: sets.insert(0, 17)), (None, None, None)),
    "object_in_second_set": (changed(lambda doc, sets: sets[1]["rowSet"][0].__setitem__(1, {"left": 5, "right": 4})), ("nested_cell", 1, None)),
    "short_last_row": (changed(lambda doc, sets: sets[0]["rowSet"][2].pop()), ("bad_row", 0, 2)),
    "sets_missing": (changed(lambda doc, sets: doc.pop("resultSets")), ("bad_container", None, None)),
    "sets_null_beside_object": (changed(lambda doc, sets: doc.update(resultSets=None, resultSet=sets[0])), ("bad_container", None, None)),
    "header_is_number": (changed(lambda doc, sets: sets[1]["headers"].__setitem__(0, 1)), ("non_string_header", 1, None)),
    "name_is_empty": (changed(lambda doc, sets: sets[1].update(name="")), ("bad_name", 1, None)),
    "rows_are_text": (changed(lambda doc, sets: sets[0].update(rowSet="none")), ("bad_row_set", 0, None)),
    "cut_off": (json.dumps(SOUND)[:-40], ("invalid_json", None, None)),
    "text_after_value": (json.dumps(SOUND) + " ok", ("invalid_json", None, None)),
    "two_values": (json.dumps(SOUND) + ', "~end~"', ("invalid_json", None, None)),
    "repeated_key": ('{"resource": "first", ' + json.dumps(SOUND)[1:], (None, None, None)),
    "a_number": ("12", ("not_object", None, None)),
}


@pytest.fixture(scope="module")
def archive(spark):
    rows = [(k, "boxscoretraditionalv2", "2023-24", None, "{}", T0, b) for k, (b, _) in CASES.items()]
    schema = "envelope_id string, endpoint string, season string, game_id string, params string, fetched_at timestamp, body string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def checked(archive):
    return {r["envelope_id"]: r for r in env.with_validation(env.parse_envelopes(archive)).collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_first_fault(checked, case):
    r = checked[case]
    fault = CASES[case][1]
    assert (r["fault"], r["fault_set"], r["fault_row"]) == fault
    assert r["valid"] == (fault[0] is None)


def test_bodies_read_in_parts_equal_whole_ones(archive, checked, monkeypatch):
    monkeypatch.setattr(env, "one_json_value", lambda spark, text: F.expr("CAST(NULL AS variant)"))
    monkeypatch.setattr(env, "LARGE_BODY", 0)
    in_parts = {r["envelope_id"]: r for r in env.with_validation(env.parse_envelopes(archive)).collect()}
    unusual = {"strays_between_sets", "sets_null_beside_object", "rows_are_text"}
    assert {case for case in CASES if in_parts[case]["fault"] == "too_large"} == unusual
    for case in CASES.keys() - unusual:
        same = [c for c in in_parts[case].asDict() if c not in ("doc", "sets")]
        assert [in_parts[case][c] for c in same] == [checked[case][c] for c in same], case
        whole, parts = ([(s["name_text"], s["header_names"], [list(map(str, row)) for row in s["rows"]]) for s in r["sets"] or []] for r in (checked[case], in_parts[case]))
        assert parts == whole, case


LARGE = """
import sys
from pyspark.sql import functions as F
from hoopline.operators import envelopes as env
from hoopline.session import build_session

spark = build_session("local[1]", 1)
columns = ["season", "game_id", "params", "fetched_at"]
padded = """ + "'''" + """concat('{"more": [', array_join(array_repeat(concat('"', repeat(endpoint, 10000000), '"'), 14), ','), '],', substr(body, 2))""" + "'''" + """
rows = spark.createDataFrame([("x", sys.argv[1]), ("x", sys.argv[1] + " ok")], "endpoint string, body string").coalesce(1)
rows = rows.select("endpoint", F.lit("e").alias("envelope_id"), *[F.lit("").alias(c) for c in columns], F.expr(padded).alias("body"))
print([(r.fault, r.n) for r in env.with_validation(env.parse_envelopes(rows)).select("fault", F.size("sets").alias("n")).collect()])
"""


def test_a_body_above_the_size_of_a_variant_is_valid():
    """In a session of its own, since such bodies need more memory than the shared one has."""
    setting = os.environ | {"PYSPARK_SUBMIT_ARGS": "--driver-memory 4g pyspark-shell", "PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", LARGE, CASES["sound"][0]], env=setting, capture_output=True, text=True, timeout=300)
    assert run.stdout.splitlines()[-1:] == ["[(None, 2), ('invalid_json', 0)]"], run.stderr[-3000:]


def test_parse_flags(checked):
    for case in ("cut_off", "text_after_value", "two_values"):
        assert checked[case]["parsed"] is False and checked[case]["is_object"] is None
    assert checked["a_number"]["parsed"] is True and checked["a_number"]["is_object"] is False
    assert checked["repeated_key"]["resource"] == "x"


def test_result_set_listing(archive):
    sets = {(r["envelope_id"], r["set_pos"]): r for r in env.result_sets(env.parse_envelopes(archive)).collect()}
    # Non-object entries are dropped before numbering; the plural key wins even when null.
    assert sets[("strays_between_sets", 0)]["name"] == "ShotZones" and ("strays_between_sets", 2) not in sets
    assert ("sets_null_beside_object", 0) not in sets
    assert sets[("one_set_as_object", 0)]["source"] == "resultSet"
    assert sets[("no_rows", 0)]["row_count"] == 0 and sets[("no_rows", 0)]["header_count"] == 3
    assert sets[("rows_are_text", 0)]["row_count"] is None


def test_repeated_names_are_suffixed(archive):
    valid = env.with_validation(env.parse_envelopes(archive)).where("valid")
    names = {(r["envelope_id"], r["set_pos"]): r["table_name"] for r in env.uniquified(valid).collect()}
    assert [names[("same_name_thrice", i)] for i in range(4)] == ["shot_zones", "hustle_totals", "hustle_totals_2", "hustle_totals_3"]


def test_snake_case_examples(spark):
    from hoopline.functions.names import snake_case

    df = spark.createDataFrame([("LeagueDashPlayerStats",), ("PlayByPlay",), ("LeagueDashPtStats",), ("_Odd_",)], "n string")
    assert [r[0] for r in df.select(snake_case("n")).collect()] == [
        "league_dash_player_stats", "play_by_play", "league_dash_pt_stats", "odd"]


def test_binding_by_header_name_ignores_order(spark):
    a = body([rs("PlayerStats", ["GAME_ID", "PLAYER_ID", "PTS"], [["0022400001", 1, 7]])])
    b = body([rs("PlayerStats", ["PTS", "PLAYER_ID", "GAME_ID"], [[7, 1, 22400001]])])
    df = spark.createDataFrame([("a", a), ("b", b)], "envelope_id string, body string").withColumn("endpoint", F.lit("e"))
    prim = env.primary_sets(env.with_validation(env.parse_envelopes(df)).where("valid"))
    rows = env.bind_rows(prim, [("GAME_ID", "string"), ("PLAYER_ID", "bigint"), ("PTS", "bigint"), ("MIN", "string")],
                         ["envelope_id"]).orderBy("envelope_id").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, "0022400001", 1, 7, None), (0, "22400001", 1, 7, None)]


def test_type_inference_pools_envelopes(spark):
    a = body([rs("T", ["I", "D", "B", "S", "N", "M"], [[1, 1.5, True, "x", None, 1]])])
    b = body([rs("T", ["I", "D", "B", "S", "N", "M"], [[2, 2, False, "y", None, "z"]])])
    df = spark.createDataFrame([("a", a), ("b", b)], "envelope_id string, body string").withColumn("endpoint", F.lit("e"))
    types = {r["header"]: r["spark_type"]
             for r in env.column_types(env.with_validation(env.parse_envelopes(df)).where("valid")).collect()}
    assert types == {"I": "bigint", "D": "double", "B": "boolean", "S": "string", "N": "string", "M": "string"}


def test_game_listing_is_lenient_and_ordered(spark):
    sched = body([rs("Other", ["X"], [[1]]),
                  rs("LeagueGameFinderResults", ["SEASON_ID", "GAME_ID"],
                     [["22023", "0022300002"], ["22023", 22300001], [], ["22023"], ["22023", None], ["22023", "0022300002"]])])
    df = spark.createDataFrame([("s", "2023-24", sched)], "envelope_id string, season string, body string")
    got = sorted((r["game_id"], r["first_row"]) for r in game_listing(env.parse_envelopes(df)).collect())
    assert got == [("0022300002", 0), ("22300001", 1)]


def test_latest_fetch_wins_even_when_invalid(spark):
    rows = [("a", "e", "2023-24", None, T0), ("b", "e", "2023-24", None, T0 + dt.timedelta(days=1)),
            ("c", "e", "2023-24", None, T0 + dt.timedelta(days=1)), ("c", "e", "2023-24", None, T0 + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "envelope_id string, endpoint string, season string, game_id string, fetched_at timestamp")
    out = env.latest_per_unit(df, ["endpoint", "season", "game_id"]).collect()
    assert [(r["envelope_id"], r["fetches"]) for r in out] == [("c", 3)]


def test_cells_as_text_give_the_same_types_and_rows(spark):
    """Cells made up for the test, of every kind and of mixed kinds."""
    headers = ["I", "D", "B", "S", "N", "M", "L"]
    a = body([rs("T", headers, [[1, 1.50, True, " x", None, 1, 12345678901234567890], [None, 1e-7, None, "", None, 2.0, 1]])])
    b = body([rs("T", headers[::-1], [[3, "z", None, "é\"", False, 2, -2]])])
    df = spark.createDataFrame([("a", a), ("b", b)], "envelope_id string, body string").withColumn("endpoint", F.lit("e"))
    valid = env.with_validation(env.parse_envelopes(df)).where("valid")
    cells, texts = env.primary_sets(valid), valid.select("endpoint", "envelope_id", env.first_set_as_text().alias("s"))
    columns = loads.primary_schema(cells, "e")
    assert columns == loads.primary_schema(texts, "e")
    assert dict(columns) == {"I": "bigint", "D": "double", "B": "boolean", "S": "string", "N": "string", "M": "string", "L": "double"}
    bound = [sorted(map(repr, env.bind_rows(sets, [*columns, ("NONE", "bigint")], ["envelope_id"]).collect())) for sets in (cells, texts)]
    assert bound[0] == bound[1] and len(bound[0]) == 3
