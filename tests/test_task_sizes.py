"""Steps that hold a task's rows in memory get more tasks as the tables grow, not larger ones."""

from __future__ import annotations

import re

import pytest

from hoopline.operators import tasks
from hoopline.plans import models, plays, storage
from hoopline.sources.tables import SCHEMAS

GAMES, EVENTS = 30, 20


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up games of two teams, with five starters each and no substitutions."""
    root = str(tmp_path_factory.mktemp("games"))
    events = spark.range(GAMES * EVENTS).selectExpr(
        "if(id % 2 = 0, '2022-23', '2023-24') season", f"concat('00222', lpad(id div {EVENTS}, 5, '0')) game_id", f"id % {EVENTS} eventnum", "1L period",
        f"concat(11 - id % {EVENTS} div 2, ':00') pctimestring", "null wctimestring", "1 + id % 2 team_id", "id % 2 = 0 is_home", "10 + id % 2 player_id",
        "'made_shot' kind", "2L pts", "null sub_in_id", "null description")
    lines = spark.range(GAMES * 10).selectExpr(
        "'2022-23' season", "concat('00222', lpad(id div 10, 5, '0')) game_id", "1 + id % 2 team_id", "10 + id % 10 player_id", "'G' start_position", "'10:00' min")
    for name, rows in (("plays", events), ("box_scores", lines)):
        typed = spark.createDataFrame([], SCHEMAS[name]).unionByName(rows, allowMissingColumns=True)
        typed.write.parquet(f"{root}/{name}.parquet")
    return root


def dealt(df) -> set[int]:
    """The numbers of partitions over which the plan deals rows by game."""
    return {int(n) for n in re.findall(r"hashpartitioning\(game_id#\d+, (\d+)\)", df._jdf.queryExecution().executedPlan().toString())}


QUERIES = [
    plays.possessions, plays.game_flow, plays.running_score, plays.lineup_four_factors, plays.player_impact, plays.lineup_trios,
    plays.lineup_quartets, plays.clutch_on_off_grid, plays.on_court_stints, plays.lineup_duos, plays.player_clutch_stats,
    plays.approx_distinct_lineups, plays.on_off_splits, plays.lineup_stats, models.win_probability,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_events_of_more_games_get_more_tasks(spark, folder, monkeypatch, query):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    assert GAMES * EVENTS // 50 in dealt(query(spark, folder))


def test_written_rows_are_dealt_by_count(spark, folder, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    written = storage.write_table(spark, folder)
    assert written.count() == GAMES * EVENTS
    assert len(written.inputFiles()) >= GAMES * EVENTS // 50


def test_cuts_of_games_meet_their_events_in_tasks_of_a_fixed_size(spark, folder, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    plan = plays.player_impact(spark, folder)._jdf.queryExecution().executedPlan().toString()
    joined = re.findall(r"hashpartitioning\(game_id#\d+, eventnum#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)
    assert {int(n) for n in joined} == {GAMES * EVENTS // 50}


@pytest.mark.parametrize("query, rows", [(plays.clutch_on_off_grid, 1), (plays.lineup_four_factors, 2)], ids=lambda q: getattr(q, "__name__", q))
def test_stints_meet_their_events_in_tasks_of_a_fixed_size(spark, folder, monkeypatch, query, rows):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    sorted_in = re.findall(r"hashpartitioning\(game_id#\d+, side#\d+L, (\d+)\)", plan)
    assert {int(n) for n in sorted_in} == {rows * GAMES * EVENTS // 50}
