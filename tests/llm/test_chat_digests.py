"""Digests of the stored conversations against a reading in plain Python."""

from __future__ import annotations

import hashlib

import pandas as pd
import pytest

from hoopline.llm.chat_format import conversation_digests


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_digests_equal_the_stored_turns(spark, request, which):
    path = f"{request.getfixturevalue(which)}/conversations.parquet"
    rows = pd.read_parquet(path)
    talks = {}
    for r in rows.itertuples():
        turn = float("-inf") if pd.isna(r.turn) else r.turn
        talks.setdefault(None if pd.isna(r.conv_id) else r.conv_id, []).append((turn, r.role or "", r.text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for name, said in talks.items():
        said.sort()
        loss = "".join(text for _, role, text in said if role == "assistant")
        expected[name] = (len(said), digest("".join(f"{role}\n{text}\n" for _, role, text in said)), len(loss), digest(loss))
    found = conversation_digests(spark.read.parquet(path)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected
    assert len(found) == len(expected)
