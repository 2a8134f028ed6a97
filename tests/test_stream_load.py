"""The streaming games load equals one batch load, however responses arrive and wherever it stops."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import pytest

from hoopline.plans import loads
from hoopline.sources.tables import SCHEMAS
from hoopline.streaming import ingest_stream

SCHEDULE, BOX, PLAYS = loads.SCHEDULE_ENDPOINT, loads.BOX_ENDPOINT, loads.PLAYS_ENDPOINT


def fetch(day, endpoint, game, rows, headers=("GAME_ID", "PTS")):
    """A response made up for the test; rows that do not fit the headers make it invalid."""
    body = json.dumps({"resultSets": [{"name": "Lines", "headers": list(headers), "rowSet": rows}]})
    return (f"{endpoint}-{game}-{day}", endpoint, "2001-02", game, "{}", datetime(2024, 1, day), body)


BATCHES = [
    [fetch(1, SCHEDULE, None, [["1", 0], ["2", 0], ["3", 0], ["4", 0]]), fetch(1, BOX, "1", [["1", 9]]), fetch(1, PLAYS, "1", [["1", 9]]),
     fetch(1, BOX, "2", [["2", 5]]), fetch(1, BOX, "3", [["3", 7]])],
    [fetch(2, PLAYS, "2", [["2", 5]]), fetch(1, BOX, "1", [["1", 9]]), fetch(2, PLAYS, "3", [["3", 7]])],
    [fetch(3, BOX, "1", [["1", 9], ["1", 8]]), fetch(3, BOX, "2", [["2"]])],
]


def warehouse(spark):
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="hoopline-wh-"))
    spark.createDataFrame([("games", "4", datetime(2023, 1, 1))], "domain string, key string, completed_at timestamp").write.parquet(wh.ledger_path)
    return wh


def state(spark, wh):
    """Rows of both tables and the marked games."""
    tables = [sorted(map(tuple, loads.stored_table(spark, wh.table(t)).select("GAME_ID", "PTS").collect())) for t in ("games", "play_by_play")]
    return *tables, sorted(r.key for r in wh.ledger(spark).collect())


@pytest.mark.parametrize("stop", [None, "merge_into_table", "write_games", "now_utc"])
def test_stream_equals_one_batch_load(spark, monkeypatch, stop):
    frames = [spark.createDataFrame(rows, SCHEMAS["envelopes"]) for rows in BATCHES]
    whole = warehouse(spark)
    expected = loads.run_games_load(spark, frames[0].union(frames[1]).union(frames[2]), whole)
    streamed = warehouse(spark)
    for i, batch in enumerate(frames):
        if stop:
            with monkeypatch.context() as m:
                real = getattr(loads, stop)

                def stops_after(*args, **kwargs):
                    real(*args, **kwargs)
                    raise InterruptedError

                m.setattr(loads, stop, stops_after)
                with pytest.raises(InterruptedError):
                    ingest_stream.process_batch(spark, streamed, batch, i)
        ingest_stream.process_batch(spark, streamed, batch, i)
        if i == 0:
            assert ingest_stream.quarantined(spark, streamed.root).count() == 0  # halves are waited for
    got = ingest_stream.current_status(spark, streamed.root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert state(spark, streamed) == state(spark, whole)
    assert [r.game_id for r in ingest_stream.quarantined(spark, streamed.root).collect()] == ["0000000002"]
