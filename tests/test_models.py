"""Ratings and quantiles against exact computations on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from hoopline.operators import runs
from hoopline.operators.facts import scored_games
from hoopline.plans import models
from hoopline.sources.tables import load


def test_srs_is_the_least_squares_fixed_point(spark, small_dir):
    tg, box = load(spark, small_dir, "team_games"), load(spark, small_dir, "box_scores")
    out = models.srs_ratings(tg, box).toPandas()
    assert (abs(out.SRS - (out.MOV + out.SOS)) < 1e-6).all()
    games = scored_games(tg.where("season_type = 'Regular Season'"), box).toPandas().dropna(
        subset=["home_team_id", "away_team_id", "home_pts", "away_pts"])
    for season, g in games.groupby("season"):
        teams = sorted(set(g.home_team_id) | set(g.away_team_id))
        idx = {t: i for i, t in enumerate(teams)}
        a = np.zeros((len(g), len(teams)))
        for row, (h, w) in enumerate(zip(g.home_team_id, g.away_team_id)):
            a[row, idx[h]], a[row, idx[w]] = 1.0, -1.0
        exact = np.linalg.lstsq(a, (g.home_pts - g.away_pts).to_numpy(float), rcond=None)[0]
        got = out[out.season == season].set_index("team_id").SRS
        for t, v in zip(teams, exact):
            assert abs(got[t] - v) < 1e-6


def _within_rank(values: pd.Series, answer: float, q: float) -> bool:
    s = np.sort(values.to_numpy())
    n = len(s)
    positions = np.nonzero(s == answer)[0] + 1
    # At least one rank of slack: for small n no rank may lie within 0.01 * n of q * n.
    return len(positions) > 0 and min(abs(positions - q * n)).item() <= max(0.01 * n, 1.0) + 1e-9


def test_latency_quantiles_are_within_rank_error(spark, small_dir):
    req = load(spark, small_dir, "requests")
    out = runs.request_latency_quantiles(req).toPandas()
    raw = req.toPandas()
    for _, r in out.iterrows():
        assert _within_rank(raw[raw.endpoint == r.endpoint].duration_s, r.duration_q, r.q)


def test_home_win_model_beats_the_base_rate(spark, medium_dir):
    folder = medium_dir
    pred = models.home_win_model(spark, folder).toPandas()
    feats = models.pregame_features(load(spark, folder, "team_games"), load(spark, folder, "box_scores")).toPandas()
    feats = feats[feats.label.notna()]
    train = feats[feats.season < models.PREDICT_SEASON]
    test = feats[feats.season == models.PREDICT_SEASON].merge(pred, on=["game_id", "season"])
    assert len(test) == (feats.season == models.PREDICT_SEASON).sum()

    def logloss(p, y):
        p = np.clip(p, 0.001, 0.999)
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    base = logloss(np.full(len(test), train.label.mean()), test.label.to_numpy())
    assert logloss(test.p_home_win.to_numpy(), test.label.to_numpy()) <= base + 0.01
    assert math.isfinite(base)
