"""The load of tracking families against a plain-Python reading of the responses."""

from __future__ import annotations

import json
from datetime import datetime

import pandas as pd
import pytest

from hoopline.plans import tracking
from hoopline.sources.tables import load
from reading import parse, valid_primary, winners

ORDER = list(tracking.FAMILIES)


def read_plainly(responses: pd.DataFrame) -> tuple[dict, set]:
    """The wide rows by key, and the units whose latest response is not valid."""
    asked = responses.rename(columns={"response_id": "envelope_id"})
    params = [parse(p) if isinstance(p, str) else None for p in asked.params]
    for column, name in (("league", "LeagueID"), ("season", "Season"), ("family", "PtMeasureType")):
        asked[column] = [p.get(name) if isinstance(p, dict) else None for p in params]
    asked = asked.dropna(subset=["league", "season", "family"])
    number = lambda v: v if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    rows, rejected = {}, set()
    for w in sorted(winners(asked, ["league", "season", "family"]).itertuples(), key=lambda w: ORDER.index(w.family)):
        first = valid_primary(parse(w.body) if isinstance(w.body, str) else None)
        if first is None:
            rejected.add((w.league, w.season, w.family))
            continue
        seen = set()
        for cells in first["rowSet"]:
            cell = dict(reversed(list(zip(first["headers"], cells)))).get
            key = (w.league, w.season, number(cell("PLAYER_ID")), number(cell("TEAM_ID")))
            if None in key or key in seen:
                continue
            seen.add(key)
            player = {"PLAYER_NAME": cell("PLAYER_NAME"), **{c: number(cell(c)) for c in ("GP", "W", "L", "MIN")}}
            rows.setdefault(key, player).update({c: number(cell(c)) for c in tracking.FAMILIES[w.family]})
    return rows, rejected


def check(found: pd.DataFrame, expected: dict) -> None:
    assert len(found) == len(expected)
    for r in found.to_dict("records"):
        want = expected[tuple(r[k] for k in tracking.KEYS)]
        for name, value in r.items():
            if name not in tracking.KEYS:
                assert (pd.isna(value) and want.get(name) is None) or value == want[name], (name, r)


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_wide_rows_and_rejected_units(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    expected, rejected = read_plainly(pd.read_parquet(f"{folder}/tracking_responses.parquet"))
    found = tracking.ingest_tracking_families(spark, folder)
    assert ", ".join(f"{c} {t}" for c, t in found.dtypes) == tracking.TABLE
    check(found.toPandas(), expected)
    tracking.load_tracking(load(spark, folder, "tracking_responses"), str(tmp_path / "load"))
    faults = spark.read.parquet(str(tmp_path / "load" / "rejected")).collect()
    assert {(r.league_id, r.season, r.family) for r in faults} == rejected and all(r.fault for r in faults)


def test_a_fault_stays_in_its_family(spark, tmp_path):
    """Made-up responses: a damaged later fetch, a repeated player, text for a number, and no response at all."""
    body = lambda headers, *rows: json.dumps({"resultSets": [{"name": "T", "headers": headers, "rowSet": rows}]})
    ask = lambda family: json.dumps({"LeagueID": "00", "Season": "2023-24", "PtMeasureType": family})
    at = [datetime(2024, 1, d) for d in (1, 2)]
    player = ["PLAYER_ID", "TEAM_ID", "PLAYER_NAME", "GP"]
    rows = [
        ("a", ask("Drives"), at[0], body([*player, "DRIVES"], [1, 9, "A", 5, 70])),
        ("b", ask("Drives"), at[1], '{"resultSets": ['),
        ("c", ask("Passing"), at[0], body(["PASSES_MADE", *player, "DRIVES"], [3, 1, 9, "B", 6, 1], [4, 1, 9, "C", 7, 2], ["5", 2, 9, "D", "8", 3], [6, None, 9, "E", 1, 4])),
        ("d", json.dumps({"LeagueID": "00"}), at[0], body(player, [3, 9, "F", 1])),
    ]
    schema = "response_id string, params string, fetched_at timestamp, body string"
    folder = str(tmp_path / "load")
    tracking.load_tracking(spark.createDataFrame(rows, schema), folder)
    found = {r.PLAYER_ID: r for r in spark.read.parquet(f"{folder}/player_tracking").collect()}
    assert found.keys() == {1, 2}
    assert (found[1].PLAYER_NAME, found[1].GP, found[1].PASSES_MADE, found[1].DRIVES) == ("B", 6, 3.0, None)
    assert (found[2].PLAYER_NAME, found[2].GP, found[2].PASSES_MADE) == ("D", None, None)
    assert [(r.family, r.response_id, r.fault) for r in spark.read.parquet(f"{folder}/rejected").collect()] == [("Drives", "b", "invalid_json")]
    tracking.load_tracking(spark.createDataFrame([], schema), str(tmp_path / "empty"))
