"""Load jobs: data first, ledger second; reruns and restarts change nothing."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hoopline.plans import loads
from hoopline.sources.tables import load


def _warehouse(spark, folder):
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="hoopline-wh-"))
    load(spark, folder, "ledger").write.mode("overwrite").parquet(wh.ledger_path)
    return wh


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def envs(spark, small_dir):
    return load(spark, small_dir, "envelopes")


def test_season_load_twice_changes_nothing(spark, small_dir, envs):
    wh = _warehouse(spark, small_dir)
    first = {r["season"]: r["status"] for r in loads.load_season_dataset(spark, envs, wh, "leaguegamefinder").collect()}
    table = _rows(spark.read.parquet(wh.table("schedule")))
    second = {r["season"]: r["status"] for r in loads.load_season_dataset(spark, envs, wh, "leaguegamefinder").collect()}
    assert set(second.values()) <= {"skipped", "rejected"}
    assert all(second[s] == "skipped" for s, st in first.items() if st == "written")
    assert _rows(spark.read.parquet(wh.table("schedule"))) == table


def test_games_load_twice_changes_nothing(spark, small_dir, envs):
    wh = _warehouse(spark, small_dir)
    plan = loads.run_games_load(spark, envs, wh).toPandas()
    games = _rows(spark.read.parquet(wh.table("games")))
    again = loads.run_games_load(spark, envs, wh).toPandas()
    assert set(again.status) <= {"failed"}
    assert set(again.game_id) == set(plan[plan.status == "failed"].game_id)
    assert _rows(spark.read.parquet(wh.table("games"))) == games


def test_good_plus_quarantined_is_pending_and_only_good_are_marked(spark, small_dir, envs):
    wh = _warehouse(spark, small_dir)
    before = spark.read.parquet(wh.ledger_path).where(F.col("domain") == "games").count()
    plan = loads.run_games_load(spark, envs, wh).toPandas()
    listed = loads.listed_games(envs)
    pending = loads.L.pending_padded(listed, "game_id", load(spark, small_dir, "ledger"), "games").count()
    assert len(plan) == pending == plan.game_id.nunique()
    assert (plan.status == "loaded").sum() + (plan.status == "failed").sum() == pending
    assert plan[plan.status == "failed"].reason.notna().all() and plan[plan.status == "loaded"].reason.isna().all()
    after = spark.read.parquet(wh.ledger_path).where(F.col("domain") == "games").count()
    assert after - before == (plan.status == "loaded").sum()
    quarantined = spark.read.parquet(wh.quarantine_path).count()
    assert quarantined == (plan.status == "failed").sum()


def test_interrupted_then_resumed_equals_uninterrupted(spark, small_dir, envs):
    whole = _warehouse(spark, small_dir)
    loads.run_games_load(spark, envs, whole)
    resumed = _warehouse(spark, small_dir)
    seasons = sorted(r["season"] for r in loads.listed_games(envs).select("season").distinct().collect())
    # Stop after writing some seasons but before marking them, then run again.
    loads.run_games_load(spark, envs, resumed, seasons=seasons[:1], mark=False)
    loads.run_games_load(spark, envs, resumed)
    for table in ["games", "play_by_play"]:
        a = spark.read.parquet(whole.table(table))
        b = spark.read.parquet(resumed.table(table)).select(*a.columns)
        assert _rows(a) == _rows(b)


def test_ingest_all_counts_match_tables(spark, small_dir):
    out = loads.ingest_all(spark, small_dir).toPandas()
    assert (out.rows_written > 0).all()
    assert set(out.table_name) <= {"schedule", "games", "play_by_play", "teams", "players", "player_tracking", "lineups"}
    assert not out.duplicated(["table_name", "season"]).any()


def test_lineup_ids_are_canonical(spark):
    df = spark.createDataFrame([("-205-11-7001-",), ("7001-11-205",)], "g string")
    assert [r[0] for r in df.select(loads.canonical_group_id(F.col("g"))).collect()] == ["-11-205-7001-"] * 2


def _pd(folder, name):
    import pandas as pd
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("endpoint,job", [("leaguegamefinder", "ingest_schedule"), ("leaguedashteamstats", "ingest_teams")])
def test_season_loads_match_python_reading(spark, request, which, endpoint, job):
    import reading

    small_dir = request.getfixturevalue(which)
    env = _pd(small_dir, "envelopes")
    led = _pd(small_dir, "ledger")
    domain, _ = loads.SEASON_DATASETS[endpoint]
    done = set(led[led.domain == domain].key)
    expected = Counter()
    for _, e in reading.winners(env[env.endpoint == endpoint], ["season"]).iterrows():
        if f"{endpoint}:{e.season}" in done:
            continue
        s = reading.valid_primary(reading.parse(e.body))
        if s is None:
            continue
        for row in s["rowSet"]:
            cells = dict(zip(s["headers"], row))
            expected[(e.season,) + tuple(str(cells.get(h)) if cells.get(h) is not None else None
                                         for h in loads.HEADER_ORDER[endpoint])] += 1
    out = getattr(loads, job)(spark, small_dir)
    got = Counter(tuple(None if v is None else (str(v) if i else v) for i, v in enumerate(r)) for r in out.collect())
    assert got == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_games_statuses_match_python_reading(spark, request, which):
    import reading

    small_dir = request.getfixturevalue(which)
    env = _pd(small_dir, "envelopes")
    led = _pd(small_dir, "ledger")
    done = {k.zfill(10) for k in led[led.domain == "games"].key}
    listed = {}
    for _, e in reading.winners(env[env.endpoint == "leaguegamefinder"], ["season"]).iterrows():
        doc = reading.parse(e.body)
        if not isinstance(doc, dict) or not isinstance(doc.get("resultSets"), list):
            continue
        hit = next((s for s in doc["resultSets"] if isinstance(s, dict) and isinstance(s.get("headers"), list)
                    and "GAME_ID" in s["headers"]), None)
        if hit is None:
            continue
        pos = hit["headers"].index("GAME_ID")
        for row in hit.get("rowSet") or []:
            if isinstance(row, list) and len(row) > pos and row[pos] is not None:
                listed.setdefault(str(row[pos]).zfill(10), e.season)
    game_env = env[env.endpoint.isin(["boxscoretraditionalv2", "playbyplayv2"])].copy()
    game_env["g"] = game_env.game_id.str.zfill(10)
    win = {(r.endpoint, r.g): r for _, r in reading.winners(game_env, ["endpoint", "g"]).iterrows()}
    expected = {}
    for g, season in listed.items():
        if g in done:
            continue
        sets = {}
        reason = None
        for ep, tag in [("boxscoretraditionalv2", "box"), ("playbyplayv2", "plays")]:
            w = win.get((ep, g))
            s = reading.valid_primary(reading.parse(w.body)) if w is not None else None
            sets[tag] = s
            if reason is None and w is None:
                reason = f"{tag}_missing"
            elif reason is None and s is None:
                reason = f"{tag}_invalid"
        ok = reason is None
        expected[g] = (season, g, "loaded" if ok else "failed", reason,
                       len(sets["box"]["rowSet"]) if ok else None, len(sets["plays"]["rowSet"]) if ok else None)
    got = {r["game_id"]: tuple(r) for r in loads.ingest_games(spark, small_dir).collect()}
    assert got == expected


def _team_responses(spark, seasons):
    """An archive of team responses made up for the test: season -> (set name, headers, rows)."""
    rows = [(s, "leaguedashteamstats", s, None, "{}", datetime(2024, 1, 1),
             json.dumps({"resultSets": [{"name": name, "headers": headers, "rowSet": cells}]}))
            for s, (name, headers, cells) in seasons.items()]
    return spark.createDataFrame(
        rows, "envelope_id string, endpoint string, season string, game_id string, params string, fetched_at timestamp, body string")


def test_later_loads_may_bring_other_types_and_columns(spark, small_dir):
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="hoopline-wh-"))
    loads.load(spark, small_dir, "ledger").limit(0).write.parquet(wh.ledger_path)

    def load_teams(seasons):
        report = loads.load_season_dataset(spark, _team_responses(spark, seasons), wh, "leaguedashteamstats")
        return {r.season: (r.status, r.rows_written) for r in report.collect()}

    # A season without rows is complete, though nothing is stored for it.
    assert load_teams({"1990": ("Teams", ["TEAM_ID", "PTS"], [])}) == {"1990": ("written", 0)}
    # Two names of one set share a column's type, so no fraction is lost.
    load_teams({"1991": ("Teams", ["TEAM_ID", "PTS", "GP"], [[1, 101, None]]), "1992": ("Clubs", ["TEAM_ID", "PTS", "GP"], [[1, 101.5, None]])})
    # A column without values so far takes the type of the first ones; a new column is null in earlier rows.
    faulty = ("Teams", ["TEAM_ID", "PTS"], [[1]])
    assert load_teams({"1993": ("Teams", ["TEAM_ID", "GP", "W"], [[1, 82, 40]]), "1994": faulty})["1994"] == ("rejected", None)
    table = loads.stored_table(spark, wh.table("teams"))
    assert {c: t for c, t in table.dtypes} == {"TEAM_ID": "bigint", "PTS": "double", "GP": "bigint", "W": "bigint", "season": "string"}
    got = {tuple(r) for r in table.select("season", "TEAM_ID", "PTS", "GP", "W").collect()}
    assert got == {("1991", 1, 101.0, None, None), ("1992", 1, 101.5, None, None), ("1993", 1, None, 82, 40)}
    stored = spark.read.parquet(wh.reports_path).where("status = 'rejected'").collect()
    assert [(r.season, bool(r.fault)) for r in stored] == [("1994", True)]


def test_reloaded_games_keep_one_type(spark):
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="hoopline-wh-"))
    games = lambda rows, kind: spark.createDataFrame(rows, f"season string, GAME_ID string, PLUS_MINUS {kind}")
    reloaded = lambda *ids: spark.createDataFrame([(i,) for i in ids], "game_id string")
    loads.merge_into_table(spark, wh, "games", games([("2001", "0020100001", None), ("2002", "0020200001", None)], "string"), reloaded())
    loads.merge_into_table(spark, wh, "games", games([("2001", "0020100001", 3), ("2001", "0020100002", -3)], "bigint"), reloaded("0020100001"))
    table = loads.stored_table(spark, wh.table("games")).select("season", "GAME_ID", "PLUS_MINUS")
    assert {tuple(r) for r in table.collect()} == {("2001", "0020100001", 3), ("2001", "0020100002", -3), ("2002", "0020200001", None)}
