"""Stints, lineups and on/off splits against a sequential replay of the plays."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from hoopline.operators import plays as ops
from hoopline.plans.plays import on_off_splits
from hoopline.sources.tables import load


def _elapsed(period: int, clock: str) -> float:
    m, s = clock.split(":")
    left = int(m) * 60 + int(s)
    return (period - 1) * 720 + 720 - left if period <= 4 else 2880 + (period - 5) * 300 + 300 - left


def replay(folder: str) -> dict:
    """Stints by walking each game's events in order, one team at a time."""
    plays = pd.read_parquet(os.path.join(folder, "plays.parquet"))
    plays["game_id"] = plays["game_id"].str.zfill(10)
    plays = plays.drop_duplicates(["game_id", "eventnum"]).sort_values(["game_id", "eventnum"])
    box = pd.read_parquet(os.path.join(folder, "box_scores.parquet")).drop_duplicates()
    box["game_id"] = box["game_id"].str.zfill(10)
    box = box.drop_duplicates()
    starters = box[box["start_position"].fillna("").str.len() > 0].groupby(["game_id", "team_id"])["player_id"].apply(
        lambda s: sorted(set(s)))
    out = {}
    for game, ev in plays.groupby("game_id"):
        events = list(ev.itertuples(index=False))
        first, last = events[0], events[-1]
        for (g, team), five in starters.items():
            if g != game or len(five) != 5:
                continue
            on = set(five)
            stint, start = 1, first
            acc = defaultdict(int)
            for e in events[1:]:
                if e.team_id == e.team_id and e.team_id is not None and e.pts:
                    acc["for" if e.team_id == team else "against"] += int(e.pts)
                effective = e.player_id in on and e.sub_in_id == e.sub_in_id and e.sub_in_id not in on
                if e.kind == "substitution" and e.team_id == team and effective:
                    out[(game, team, stint)] = (sorted(on), _elapsed(e.period, e.pctimestring) - _elapsed(start.period, start.pctimestring),
                                                acc["for"], acc["against"])
                    on.discard(e.player_id)
                    on.add(int(e.sub_in_id))
                    stint, start, acc = stint + 1, e, defaultdict(int)
            out[(game, team, stint)] = (sorted(on), _elapsed(last.period, last.pctimestring) - _elapsed(start.period, start.pctimestring),
                                        acc["for"], acc["against"])
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stints_equal_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {
        (r["game_id"], r["team_id"], r["stint"]): (list(r["players"]), r["seconds"], r["pts_for"], r["pts_against"])
        for r in ops.on_court_stints(load(spark, folder, "plays"), load(spark, folder, "box_scores")).collect()
    }
    expected = replay(folder)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert g[0] == v[0] and abs(g[1] - v[1]) < 1e-9 and g[2:] == v[2:], k


def test_lineup_and_pair_laws(spark, small_dir):
    stints = ops.on_court_stints(load(spark, small_dir, "plays"), load(spark, small_dir, "box_scores")).cache()
    try:
        fives = ops.lineup_stats(stints).toPandas()
        pairs = ops.lineup_duos(stints).toPandas()
        st = stints.toPandas()
        assert (fives.PLUS_MINUS == fives.PTS - fives.OPP_PTS).all()
        assert abs(fives.MIN.sum() * 60 - st.seconds.sum()) < 1e-6
        assert fives.PTS.sum() == st.pts_for.sum()
        # Each stint counts in ten pairs.
        assert abs(pairs.MIN.sum() - 10 * fives.MIN.sum()) < 1e-6 and pairs.PTS.sum() == 10 * fives.PTS.sum()
        assert all(g.count("-") == 3 for g in pairs.group_id) and all(g.count("-") == 6 for g in fives.group_id)
        for k, copies in [(3, 10), (4, 5), (5, 1)]:
            groups = ops.lineup_groups(stints, k).toPandas()
            assert abs(groups.MIN.sum() - copies * fives.MIN.sum()) < 1e-6 and groups.PTS.sum() == copies * fives.PTS.sum()
            assert all(g.count("-") == k + 1 for g in groups.group_id)
        five_groups = ops.lineup_groups(stints, 5).toPandas().sort_values(["season", "team_id", "group_id"])
        assert five_groups.reset_index(drop=True).equals(
            fives.sort_values(["season", "team_id", "group_id"]).reset_index(drop=True))
        exact = st.assign(k=st.players.apply(tuple)).groupby(["season", "team_id"]).k.nunique()
        approx = ops.approx_distinct_lineups(stints).toPandas().set_index(["season", "team_id"]).lineups_approx
        assert ((approx - exact).abs() <= 0.05 * exact).all()
    finally:
        stints.unpersist()


def _clutch_points(folder):
    """Clutch points by (season, team) and by opponent, counted event by event.

    Points without a side leave the score as it is; points without a team are nobody's.
    """
    plays = pd.read_parquet(f"{folder}/plays.parquet")
    plays["game_id"] = plays.game_id.str.zfill(10)
    plays = plays[plays.game_id.str[2] == "2"].drop_duplicates(["game_id", "eventnum"]).sort_values("eventnum")
    totals = Counter()
    for _, game in plays.groupby("game_id"):
        teams, margin = set(game.team_id.dropna()), 0
        for e in game.itertuples():
            late = e.period >= 4 and isinstance(e.pctimestring, str) and sum(
                float(n) * k for n, k in zip(e.pctimestring.split(":"), (60, 1))) <= 300
            if e.team_id in teams and late and abs(margin) <= 5:
                for team in teams:
                    totals[e.season, team, "for" if team == e.team_id else "against"] += e.pts
            margin += {True: e.pts, False: -e.pts}.get(e.is_home, 0)
    return totals


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_on_plus_off_is_the_points_of_the_events(spark, request, which):
    folder = request.getfixturevalue(which)
    totals = _clutch_points(folder)
    split = on_off_splits(spark, folder).toPandas()
    assert len(split) and sum(totals.values())
    for r in split.itertuples():
        assert r.ON_PTS_FOR + r.OFF_PTS_FOR == totals[r.season, r.team_id, "for"]
        assert r.ON_PTS_AGAINST + r.OFF_PTS_AGAINST == totals[r.season, r.team_id, "against"]
