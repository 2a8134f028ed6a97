"""Distributed ranks equal ordinary descending ranks, ties and nulls included."""

from __future__ import annotations

import numpy as np
import pandas as pd

from hoopline.operators.ranks import with_rank


def test_ranks_match_pandas(spark):
    rng = np.random.default_rng(7)
    # Invented values: one group holds most rows, values repeat, some are null.
    groups = rng.choice(["big", "small", "tiny"], size=3000, p=[0.8, 0.18, 0.02])
    values = rng.integers(0, 400, size=3000).astype(float)
    values[rng.random(3000) < 0.05] = np.nan
    pdf = pd.DataFrame({"g": groups, "id": np.arange(3000), "v": values})
    df = spark.createDataFrame([(r.g, int(r.id), None if np.isnan(r.v) else float(r.v)) for r in pdf.itertuples()],
                               "g string, id bigint, v double")
    got = with_rank(df, ["g"], "v", "r", 16.0).toPandas().set_index("id").r
    expected = pdf.groupby("g").v.rank(method="min", ascending=False)
    for i, e in zip(pdf.id, expected):
        assert (pd.isna(e) and pd.isna(got[i])) or got[i] == int(e)
    last = with_rank(df, ["g"], "v", "r", 0.5, nulls_last=True).toPandas().set_index("id").r
    non_null = pdf.groupby("g").v.count()
    for i, g, v in zip(pdf.id, pdf.g, pdf.v):
        if np.isnan(v):
            assert last[i] == non_null[g] + 1
