"""Game flow, player impact and live scores against a walk through each game's events."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hoopline.operators.impact import PENALTY
from hoopline.plans.plays import game_flow, player_impact, running_score
from hoopline.sources.tables import SCHEMAS, load
from hoopline.streaming import live_scores

FOLDERS = pytest.mark.parametrize("which", ["small_dir", "odd_dir"])


def elapsed(e) -> int:
    minutes, seconds = e.pctimestring.split(":")
    left = int(minutes) * 60 + int(seconds)
    return e.period * 720 - left if e.period <= 4 else 2880 + (e.period - 4) * 300 - left


def games(folder: str):
    plays = pd.read_parquet(os.path.join(folder, "plays.parquet")).astype({"is_home": object})
    plays["game_id"] = plays["game_id"].str.zfill(10)
    plays = plays.drop_duplicates(["game_id", "eventnum"]).sort_values(["game_id", "eventnum"])
    for game_id, events in plays.groupby("game_id"):
        yield game_id, list(events.itertuples(index=False))


def known(value) -> bool:
    return value is not None and value == value


def story(events, home: bool) -> tuple:
    """A side's row of the game flow, event by event."""
    quarters, score, run, longest, largest, led, changes, ties, leader = defaultdict(int), [0, 0], 0, 0, 0, 0, 0, 0, None
    for i, e in enumerate(events):
        if known(e.is_home) and known(e.pts) and e.pts:
            own = bool(e.is_home) == home
            score[0 if own else 1] += int(e.pts)
            run = run + int(e.pts) if own else 0
            longest = max(longest, run)
            quarters[min(e.period, 5)] += int(e.pts) if own else 0
            ties += score[0] == score[1]
        lead = score[0] - score[1]
        largest = max(largest, lead)
        if lead > 0 and i + 1 < len(events):
            led += elapsed(events[i + 1]) - elapsed(e)
        if lead:
            changes += leader is not None and leader != (lead > 0)
            leader = lead > 0
    return (*[quarters[q] for q in range(1, 6)], score[0], largest, led, longest, changes, ties)


@FOLDERS
def test_game_flow_equals_a_walk_through_the_events(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = {(g, home): story(events, home) for g, events in games(folder) for home in (True, False) if any(e.is_home == home for e in events)}
    assert {(r.game_id, r.is_home): tuple(r)[4:] for r in game_flow(spark, folder).collect()} == expected


def fives(folder: str) -> dict:
    box = pd.read_parquet(os.path.join(folder, "box_scores.parquet"))
    box["game_id"] = box["game_id"].str.zfill(10)
    first = box[box["start_position"].fillna("").str.len() > 0].groupby(["game_id", "team_id"])["player_id"].agg(lambda p: set(p.astype(int)))
    return {k: v for k, v in first.items() if len(v) == 5}


def cut_games(folder: str):
    """season, home five, away five, minutes and margin of every piece, by replaying substitutions."""
    starters = fives(folder)
    for game_id, events in games(folder):
        sides = {home: {e.team_id for e in events if e.is_home == home and known(e.team_id)} for home in (True, False)}
        on = {home: set(starters.get((game_id, next(iter(teams), None)), ())) for home, teams in sides.items()}
        if game_id[2] != "2" or not (on[True] and on[False]):
            continue
        start, margin = events[0], 0
        for e in events[1:]:
            if known(e.team_id) and known(e.pts):
                margin += int(e.pts) * (1 if e.team_id in sides[True] else -1)
            leaves = e.kind == "substitution" and known(e.team_id) and known(e.player_id) and known(e.sub_in_id)
            home = e.team_id in sides[True]
            swap = leaves and e.player_id in on[home] and e.sub_in_id not in on[home]
            if swap or e is events[-1]:
                yield e.season, sorted(on[True]), sorted(on[False]), (elapsed(e) - elapsed(start)) / 60, margin
                start, margin = e, 0
            if swap:
                on[home] = on[home] - {e.player_id} | {int(e.sub_in_id)}


@FOLDERS
def test_ratings_equal_a_direct_solution(spark, request, which):
    folder = request.getfixturevalue(which)
    seasons = defaultdict(list)
    for season, *piece in cut_games(folder):
        if piece[2] > 0:
            seasons[season].append(piece)
    found = {(r.season, r.player_id): (r.MIN, r.RATING) for r in player_impact(spark, folder).collect()}
    expected = {}
    for season, rows in seasons.items():
        players = sorted({p for home, away, _, _ in rows for p in (*home, *away)})
        x = np.zeros((len(rows), len(players) + 1))
        for row, (home, away, _, _) in zip(x, rows):
            row[-1] = 1
            row[np.searchsorted(players, home)] = 1
            row[np.searchsorted(players, away)] = -1
        t, m = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
        penalty = np.diag([PENALTY] * len(players) + [0])
        rating = np.linalg.solve(x.T @ (t[:, None] * x) + penalty, x.T @ (48 * m))
        expected |= {(season, p): (minutes, r) for p, minutes, r in zip(players, np.abs(x[:, :-1]).T @ t, rating)}
    assert found.keys() == expected.keys() and len(expected) > 50
    assert all(np.allclose(found[k], expected[k], atol=1e-6) for k in expected)


def test_live_scores_equal_the_running_score_after_a_restart(spark, odd_dir, tmp_path):
    plays = load(spark, odd_dir, "plays")
    source, out, checkpoint = (str(tmp_path / p) for p in ("in", "out", "checkpoint"))
    parts = F.pmod(F.xxhash64("game_id", "eventnum"), F.lit(3))  # every game's events arrive in all parts, out of order
    for part in range(3):
        plays.where(parts == part).unionByName(plays.where(parts == 0).limit(500)).coalesce(1).write.mode("append").parquet(source)
        live_scores.start(spark, source, out, checkpoint).awaitTermination()
    last = {}
    for r in running_score(spark, odd_dir).collect():
        last[r.game_id] = max(last.get(r.game_id, (-1,)), (r.eventnum, r.home_score, r.away_score, r.period, r.pctimestring))
    counts = {g: len(events) for g, events in games(odd_dir)}
    found = {r.game_id: r for r in live_scores.current(spark, out).collect()}
    assert {g: (r.home_score, r.away_score, r.period, r.pctimestring) for g, r in found.items()} == {g: v[1:] for g, v in last.items()}
    assert {g: r.events for g, r in found.items()} == counts
    assert all(r.is_final == (r.period >= 4 and r.pctimestring == "0:00" and r.home_score != r.away_score) for r in found.values())


def test_live_scores_keep_one_row_of_state_per_game(spark, tmp_path):
    """Made-up events: the state must not hold a row for every event, and repeats count once."""
    source, out, checkpoint = (str(tmp_path / p) for p in ("in", "out", "checkpoint"))
    made = spark.range(200).selectExpr(
        "'2023-24' season", "concat('002230000', id % 4) game_id", "id eventnum", "1L period", "'5:00' pctimestring", "id % 8 < 4 is_home", "'made_shot' kind", "2L pts")
    events = spark.createDataFrame([], SCHEMAS["plays"]).unionByName(made, allowMissingColumns=True)
    events.unionByName(events.where("eventnum < 50")).coalesce(1).write.parquet(source)
    query = live_scores.start(spark, source, out, checkpoint)
    query.awaitTermination()
    assert sum(o["numRowsTotal"] for o in query.lastProgress["stateOperators"]) == 4
    assert {(r.home_score, r.away_score, r.events) for r in live_scores.current(spark, out).collect()} == {(50, 50, 50)}
