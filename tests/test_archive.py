"""The archive path to a statistic, against a plain-Python reading of the same responses."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pandas as pd

from hoopline.plans import loads
from reading import valid_primary as _valid_primary


def test_archive_points_match_python_reading(spark, odd_dir):
    env = pd.read_parquet(os.path.join(odd_dir, "envelopes.parquet")).drop_duplicates("envelope_id")
    env = env[env.endpoint == "boxscoretraditionalv2"].copy()
    env["g"] = env.game_id.str.zfill(10)
    winners = env.sort_values(["fetched_at", "envelope_id"]).groupby("g").tail(1)
    expected = defaultdict(lambda: [0, 0])
    for _, e in winners.iterrows():
        try:
            doc = json.loads(e.body)
        except ValueError:
            continue
        s = _valid_primary(doc)
        if s is None:
            continue
        h = s["headers"]
        for r in s["rowSet"]:
            cell = dict(zip(h, r))
            if cell.get("MIN") is None:
                continue
            acc = expected[(e.season, cell.get("PLAYER_ID"))]
            acc[0] += 1
            acc[1] += cell.get("PTS") or 0
    got = {(r["season"], r["player_id"]): [r["GP"], r["PTS"] or 0]
           for r in loads.archive_points_per_game(spark, odd_dir).collect()}
    assert got == dict(expected)
