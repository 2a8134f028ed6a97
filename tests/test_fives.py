"""The clutch grid and the four factors of lineups against counts made event by event."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from hoopline.operators.plays import CLUTCH_TIMES
from hoopline.plans import plays as jobs


def games(folder):
    """Every game's events in order, each number once."""
    plays = pd.read_parquet(f"{folder}/plays.parquet")
    plays["game_id"] = plays.game_id.str.zfill(10)
    plays = plays.drop_duplicates(["game_id", "eventnum"]).sort_values(["game_id", "eventnum"])
    return [(name, list(game.itertuples())) for name, game in plays.groupby("game_id")]


def on_court(stints, game, team, eventnum):
    found = [s.players for s in stints.get((game, team), []) if s.start_event < eventnum <= s.end_event]
    return list(found[0]) if found else []


def stints_of(spark, folder):
    stints = {}
    for s in jobs.stints(spark, folder).collect():
        stints.setdefault((s.game_id, s.team_id), []).append(s)
    return stints


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clutch_grid_equals_a_count_of_events(spark, request, which):
    folder = request.getfixturevalue(which)
    stints, points = stints_of(spark, folder), Counter()
    for game, events in games(folder):
        if game[2] != "2":
            continue
        margin, teams = 0, {e.team_id for e in events if pd.notna(e.team_id)}
        home = min((e.team_id for e in events if e.is_home is True and pd.notna(e.team_id)), default=None)
        for e in events:
            late = isinstance(e.pctimestring, str) and sum(float(n) * k for n, k in zip(e.pctimestring.split(":"), (60, 1)))
            if e.period >= 4 and isinstance(e.pctimestring, str) and pd.notna(e.team_id) and e.pts:
                for team in teams:
                    side = "for" if team == e.team_id else "against"
                    for player in [None, *on_court(stints, game, team, e.eventnum)]:
                        points[e.season, team, player, side, late, margin if team == home else -margin] += e.pts
            margin += {True: e.pts, False: -e.pts}.get(e.is_home, 0)
    by_player = {}
    for (season, team, player, side, left, margin), pts in points.items():
        by_player.setdefault((season, team, player, side), []).append((left, margin, pts))
    grid = jobs.clutch_on_off_grid(spark, folder).toPandas()
    keys = ["season", "team_id", "player_id", "clutch_time", "ahead_behind", "point_diff"]
    assert not grid.duplicated(keys).any() and (grid.groupby(keys[:3]).size() == 105).all()

    def expected(r, player, side):
        low = 0 if r.ahead_behind == "Ahead or Tied" else -r.point_diff
        high = 0 if r.ahead_behind == "Behind or Tied" else r.point_diff
        rows = by_player.get((r.season, r.team_id, player, side), [])
        return sum(pts for left, margin, pts in rows if left <= CLUTCH_TIMES[r.clutch_time] and low <= margin <= high)

    for r in grid.itertuples():
        for side, on, off in (("for", r.ON_PTS_FOR, r.OFF_PTS_FOR), ("against", r.ON_PTS_AGAINST, r.OFF_PTS_AGAINST)):
            assert (on, on + off) == (expected(r, r.player_id, side), expected(r, None, side)), r
    usual = grid[(grid.clutch_time == "Last 5 Minutes") & (grid.ahead_behind == "Ahead or Behind") & (grid.point_diff == 5)]
    split = jobs.on_off_splits(spark, folder).toPandas()
    both = usual.merge(split, on=keys[:3], suffixes=("", "_split"))
    assert len(both) == len(usual) == len(split) and usual.ON_PTS_FOR.sum() > 0
    for c in ("ON_PTS_FOR", "ON_PTS_AGAINST", "OFF_PTS_FOR", "OFF_PTS_AGAINST"):
        assert (both[c] == both[f"{c}_split"]).all()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_four_factors_equal_a_count_of_events(spark, request, which):
    folder = request.getfixturevalue(which)
    stints, n = stints_of(spark, folder), Counter()
    groups = {(s.season, s.team_id, tuple(s.players)) for rows in stints.values() for s in rows}
    for game, events in games(folder):
        missed_by = None
        for e in events:
            kinds = {"made_shot": ["FGA", "FGM"], "missed_shot": ["FGA"], "turnover": ["TOV"], "free_throw_made": ["FTA"], "free_throw_missed": ["FTA"]}
            counted = list(kinds.get(e.kind, []))
            if e.kind == "made_shot" and e.pts == 3:
                counted.append("FG3M")
            if e.kind == "rebound":
                counted.append("OREB" if missed_by == e.team_id else "DREB")
            if e.kind in ("missed_shot", "free_throw_missed"):
                missed_by = e.team_id
            for (g, team), rows in stints.items() if pd.notna(e.team_id) else ():
                five = on_court(stints, game, team, e.eventnum) if g == game else []
                for what in counted if five else ():
                    n[rows[0].season, team, tuple(five), team == e.team_id, what] += 1
    got = jobs.lineup_four_factors(spark, folder).toPandas()
    assert len(got) == len(groups) and got.FGA.sum() > 0
    rate = lambda a, b: a / b if b else None
    rows = {(r.season, r.team_id, r.group_id): r for r in got.itertuples()}
    for season, team, five in groups:
        r = rows[season, team, "-" + "-".join(map(str, sorted(five))) + "-"]
        for prefix, own in (("", True), ("OPP_", False)):
            of = lambda what, side=own: n[season, team, five, side, what]
            poss = of("FGA") + 0.44 * of("FTA") - of("OREB") + of("TOV")
            want = {
                "EFG_PCT": rate(of("FGM") + 0.5 * of("FG3M"), of("FGA")), "TOV_PCT": rate(of("TOV"), poss),
                "OREB_PCT": rate(of("OREB"), of("OREB") + of("DREB", not own)), "FTA_RATE": rate(of("FTA"), of("FGA")),
            }
            if own:
                assert r.FGA == of("FGA") and abs(r.POSS - poss) < 1e-9
            for name, value in want.items():
                found = getattr(r, prefix + name)
                assert pd.isna(found) if value is None else abs(found - value) < 1e-9, (prefix + name, r)
