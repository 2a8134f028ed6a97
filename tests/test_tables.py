"""Stamping key columns, padding IDs, stacking tables, marks, and values taken from other rows."""

from __future__ import annotations

from datetime import datetime

from hoopline.operators import facts, ledger
from hoopline.operators import tables as TB
from hoopline.operators.running import latest_before


def test_existing_columns_in_any_case_are_kept(spark):
    df = spark.createDataFrame([("2023-24", "22300001", 5)], "SEASON string, Game_ID string, x int")
    out = TB.ensure_game_columns(df, "2024-25", "0022400001")
    assert out.columns == ["SEASON", "Game_ID", "x"] and out.first()["Game_ID"] == "22300001"
    df2 = spark.createDataFrame([("22300001", 5)], "GAME_ID string, x int")
    out2 = TB.ensure_game_columns(df2, "2024-25", "0022400001")
    assert out2.columns == ["season", "GAME_ID", "x"] and out2.first()["season"] == "2024-25"
    df3 = spark.createDataFrame([("22023", 5)], "season_id string, x int")
    assert TB.ensure_season(df3, "2024-25").columns == ["season", "season_id", "x"]


def test_padding_never_cuts_or_trims(spark):
    # Invented IDs, including an over-long one and one with a space.
    df = spark.createDataFrame([("22400001",), ("0022400001",), ("12345678901",), (" 7",), (None,)], "game_id string")
    got = {r["game_id"]: r["padded"] for r in TB.pad_ids(df).collect()}
    assert got == {"22400001": "0022400001", "0022400001": "0022400001", "12345678901": "12345678901",
                   " 7": "00000000 7"}


def test_union_by_name_ignores_case_and_fills_nulls(spark):
    a = spark.createDataFrame([(1, "x")], "GAME_ID int, a string")
    b = spark.createDataFrame([(2, "y")], "game_id int, b string")
    out = TB.union_tables(a, b)
    assert out.columns == ["GAME_ID", "a", "b"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", None), (2, None, "y")]


def test_drop_pending_rows_finds_the_id_column_in_any_case(spark):
    stored = spark.createDataFrame([("22400001", 1), ("0022400002", 2)], "Game_Id string, v int")
    pending = spark.createDataFrame([("0022400001",)], "game_id string")
    out = TB.drop_pending_rows(stored, pending)
    assert [tuple(r) for r in out.collect()] == [("0022400002", 2)]


def test_a_mark_replaces_a_later_time(spark):
    at = lambda year: datetime(year, 1, 1)
    schema = "domain string, key string, completed_at timestamp"
    kept = spark.createDataFrame([("games", "1", at(2026)), ("games", "2", at(2020)), ("games", "2", at(2021)), ("teams", "1", at(2019))], schema)
    marked = ledger.with_marks(kept, spark.createDataFrame([("games", "1", at(2025)), ("games", "3", at(2025))], schema))
    found = {(r.domain, r.key): r.completed_at.year for r in marked.collect()}
    assert found == {("games", "1"): 2025, ("games", "2"): 2021, ("games", "3"): 2025, ("teams", "1"): 2019} and marked.count() == 4


def test_an_opponents_unknown_value_stays_unknown(spark):
    totals = spark.createDataFrame([("g", 1, 5), ("g", 2, None), ("h", 1, 7)], "game_id string, team_id bigint, DREB bigint")
    found = {(r.game_id, r.team_id): (r.opp_team_id, r.OPP_DREB) for r in facts.with_opponent(totals, ["DREB"]).collect()}
    assert found == {("g", 1): (2, None), ("g", 2): (1, 5), ("h", 1): (None, None)}


def test_latest_before_takes_the_state_of_the_day_or_the_last_one(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("a", 9), ("b", 5)], "team string, day int")
    states = spark.createDataFrame([("a", 3, 10), ("a", 5, None), ("b", 6, 1)], "team string, since int, wins int")
    found = latest_before(rows, "day", states, "since", ["team"]).collect()
    assert sorted(map(tuple, found)) == [("a", 3, 10), ("a", 9, None)]
