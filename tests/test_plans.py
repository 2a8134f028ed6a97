"""Plan checks: no row-at-a-time Python, no cartesian products, no single-partition windows."""

from __future__ import annotations

import pytest

from hoopline.plans import landing, plays, runs, stats, storage

JOBS = [
    stats.player_season_stats, stats.team_season_stats, stats.advanced_box_score, stats.scoreboard,
    stats.standings_by_date, stats.team_game_log, stats.team_splits, stats.strength_of_schedule, stats.head_to_head,
    stats.find_games, stats.enrich_facts, stats.last_n_games, stats.filter_by_attributes, stats.league_leaders,
    plays.running_score, plays.on_court_stints, plays.lineup_stats, plays.on_off_splits, plays.player_clutch_stats,
    runs.counter_totals, runs.windowed_rates, runs.run_alerts, landing.validate_envelopes, landing.rows_to_table,
    landing.infer_schema, storage.drop_pending_rows, storage.pending_keys,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad
    assert "SinglePartition" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(stats.filter_games(spark, small_dir))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(season,2023-24)" in pushed and "EqualTo(season_type,Regular Season)" in pushed
    plays_plan = _plan(stats.filter_plays(spark, small_dir))
    assert "GreaterThanOrEqual(period,4)" in [line for line in plays_plan.splitlines() if "PushedFilters" in line][0]


def test_columns_are_pruned_at_the_scan(spark, small_dir):
    scan = [line for line in _plan(plays.running_score(spark, small_dir)).splitlines() if "ReadSchema" in line][0]
    assert "description" not in scan and "wctimestring" not in scan


def test_more_game_finder_filters(spark, small_dir):
    from hoopline.operators import filters
    from hoopline.sources.tables import load

    tg, teams, box = load(spark, small_dir, "team_games"), load(spark, small_dir, "teams"), load(spark, small_dir, "box_scores")
    rows = tg.toPandas()
    pre = filters.filter_games(tg, season_segment="Pre All-Star").toPandas()
    post = filters.filter_games(tg, season_segment="Post All-Star").toPandas()
    assert len(pre) + len(post) == len(rows)
    league = filters.filter_games(tg, league_id="00").toPandas()
    assert len(league) == (rows.game_id.str.zfill(10).str[:2] == "00").sum()
    west = filters.filter_games(tg, vs_conference="West", teams=teams).toPandas()
    conf = dict(zip(teams.toPandas().team_id, teams.toPandas().conference))
    rows["g"] = rows.game_id.str.zfill(10)
    teams_in_game = rows.groupby("g").team_id.apply(set).to_dict()
    expected = rows[[any(conf.get(o) == "West" for o in teams_in_game[g] - {t}) for g, t in zip(rows.g, rows.team_id)]]
    assert len(west) == len(expected)
    some_player = box.where("min IS NOT NULL").first()
    mine = filters.filter_games(tg, player_id=str(some_player["player_id"]), box_scores=box).toPandas()
    assert len(mine) >= 1 and (mine.team_id == some_player["team_id"]).any()
