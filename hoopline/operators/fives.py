"""Play-by-play events with the players on court: the clutch grid of every player and the four factors of every five."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopline.functions.columns import clock_seconds, season_type_digit
from hoopline.operators.facts import played, ratio
from hoopline.operators.game_flow import BALL_KINDS
from hoopline.operators.plays import CLUTCH_PERIOD, CLUTCH_TIMES, clean_plays, group_id, with_score
from hoopline.operators.tasks import task_count

MISSES = ["missed_shot", "free_throw_missed"]
#: Whether the bounds below and above a tied score reach as far as the point difference.
SCORE_STATES = {"Ahead or Behind": (1, 1), "Behind or Tied": (1, 0), "Ahead or Tied": (0, 1)}
POINT_DIFFS = range(1, 6)


def seen_by_both(events: DataFrame) -> DataFrame:
    """Every event of a team once for each team of its game: ``side`` is the team that looks on, ``own`` says
    whether the event is its own."""
    teams = F.collect_set("team_id").over(Window.partitionBy("game_id"))
    both = events.withColumn("teams", teams).where(F.col("team_id").isNotNull())
    return both.withColumn("side", F.explode("teams")).drop("teams").withColumn("own", F.col("side") == F.col("team_id"))


def with_stint(events: DataFrame, stints: DataFrame, what: Column, tasks: int) -> DataFrame:
    """Add ``stint`` and ``on``: ``what`` of the stint of ``side`` during which each event happens, null where it is unknown.

    A stint holds what follows its first event, up to its last one. Stints stand among the events of their game
    as rows of their own (``stint`` is 0 for events), and the latest one is carried along. Both are dealt
    over ``tasks`` tasks of their own, so that their sorts do not add to the memory of the tasks that made them.
    """
    marks = stints.select("game_id", F.col("team_id").alias("side"), F.col("start_event").alias("eventnum"), "stint", what.alias("on"),
                          (F.col("start_event").isNotNull() & F.col("end_event").isNotNull()).alias("bounded"))
    rows = events.withColumn("stint", F.lit(0)).unionByName(marks, allowMissingColumns=True).repartition(tasks, "game_id", "side")
    order = Window.partitionBy("game_id", "side").orderBy("eventnum", "stint").rowsBetween(Window.unboundedPreceding, 0)
    mark = F.when(F.col("stint") > 0, F.struct(F.when(F.col("bounded"), F.col("on")).alias("on")))
    latest = F.last(mark, ignorenulls=True).over(order)["on"]
    return rows.withColumn("latest", latest).withColumn("on", F.when(F.col("stint") > 0, F.col("on")).otherwise(F.col("latest"))).drop("latest", "bounded")


def clutch_on_off_grid(plays: DataFrame, box_scores: DataFrame, stints: DataFrame) -> DataFrame:
    """Points for and against with each player on and off court, in the regular season, under all 105 clutch settings.

    A late scoring event counts for the players on court and, as player null, for the team. It is added up
    once for each time window that holds it, in one sum for each range of the margin; the points off court
    are the team's less the player's. Games whose fives are unknown count as off court.
    """
    ev = clean_plays(plays.select("season", "game_id", "eventnum", "period", "pctimestring", "team_id", "is_home", "pts"))
    ev = with_score(ev.where(season_type_digit("game_id") == "2"))
    home = F.min(F.when(F.col("is_home"), F.col("team_id"))).over(Window.partitionBy("game_id"))
    ev = seen_by_both(ev.withColumn("home_team", home)).withColumn("left", clock_seconds("pctimestring"))
    late = (F.col("period") >= CLUTCH_PERIOD) & (F.col("left") <= max(CLUTCH_TIMES.values()))
    ev = ev.where(late & (F.abs("margin_before") <= max(POINT_DIFFS)) & (F.col("pts") != 0))
    ev = ev.withColumn("margin", F.when(F.col("side") == F.col("home_team"), F.col("margin_before")).otherwise(-F.col("margin_before")))

    windows = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(most).alias("most")) for name, most in CLUTCH_TIMES.items()])
    holding = F.transform(F.filter(windows, lambda w: F.col("left") <= w["most"]), lambda w: w["name"])
    counted = F.concat(F.coalesce("on", F.array().cast("array<bigint>")), F.array(F.lit(None).cast("bigint")))
    ev = with_stint(ev, stints, F.col("players"), task_count(plays)).where("stint = 0").withColumn("clutch_time", F.explode(holding)).withColumn("player_id", F.explode(counted))

    settings = [(state, diff) for state in SCORE_STATES for diff in POINT_DIFFS]

    def points(state: str, diff: int, own: bool) -> Column:
        below, above = SCORE_STATES[state]
        inside = F.col("margin").between(-diff * below, diff * above) & (F.col("own") == own)
        return F.coalesce(F.sum(F.when(inside, F.col("pts"))), F.lit(0))

    sums = F.array(*[F.struct(points(*s, True).alias("scored"), points(*s, False).alias("allowed")) for s in settings])
    sums = ev.groupBy("season", F.col("side").alias("team_id"), "player_id", "clutch_time").agg(sums.alias("sums"))
    on = sums.where(F.col("player_id").isNotNull()).withColumnRenamed("sums", "on")
    team = sums.where(F.col("player_id").isNull()).drop("player_id").withColumnRenamed("sums", "team")

    roster = played(box_scores).select("season", "team_id", "player_id").distinct()
    grid = roster.withColumn("clutch_time", F.explode(F.array(*map(F.lit, CLUTCH_TIMES))))
    grid = grid.join(on, ["season", "team_id", "player_id", "clutch_time"], "left").join(team, ["season", "team_id", "clutch_time"], "left")
    names = F.array(*[F.struct(F.lit(state).alias("ahead_behind"), F.lit(diff).alias("point_diff")) for state, diff in settings])
    grid = grid.select("season", "team_id", "player_id", "clutch_time", "on", "team", F.posexplode(names).alias("place", "setting"))
    value = lambda of, c: F.coalesce(F.get(of, F.col("place"))[c], F.lit(0)).cast("bigint")
    off = lambda c: value("team", c) - value("on", c)
    return grid.select(
        "season", "team_id", "player_id", "clutch_time", "setting.ahead_behind", "setting.point_diff",
        value("on", "scored").alias("ON_PTS_FOR"), value("on", "allowed").alias("ON_PTS_AGAINST"),
        off("scored").alias("OFF_PTS_FOR"), off("allowed").alias("OFF_PTS_AGAINST"),
    )


def lineup_four_factors(plays: DataFrame, stints: DataFrame) -> DataFrame:
    """Shooting, turnovers, rebounds and free throws of every five-player group, its own and those it allowed.

    A rebound is offensive if the last miss before it was by the same team. Groups during whose time nothing
    happened have zeros and null rates.
    """
    ev = clean_plays(plays.select("game_id", "eventnum", "team_id", "kind", "pts"))
    before = Window.partitionBy("game_id").orderBy("eventnum").rowsBetween(Window.unboundedPreceding, -1)
    missed_by = F.last(F.when(F.col("kind").isin(MISSES), F.struct("team_id")), ignorenulls=True).over(before)
    kind = F.col("kind")
    offensive = F.coalesce(missed_by["team_id"] == F.col("team_id"), F.lit(False))
    counts = {
        "FGA": kind.isin("made_shot", "missed_shot"), "FGM": kind == "made_shot", "FG3M": (kind == "made_shot") & (F.col("pts") == 3),
        "FTA": kind.isin("free_throw_made", "free_throw_missed"), "TOV": kind == "turnover",
        "OREB": (kind == "rebound") & offensive, "DREB": (kind == "rebound") & ~offensive,
    }
    seen = seen_by_both(ev.select("game_id", "eventnum", "team_id", "kind", *[c.alias(name) for name, c in counts.items()]))
    # The season of a game is that of its stints, as in the other statistics of lineups.
    group = F.struct("season", group_id(F.col("players")).alias("group_id"))
    ev = with_stint(seen.where(F.col("kind").isin(BALL_KINDS)), stints, group, 2 * task_count(plays)).where(F.col("on").isNotNull())
    totals = [F.count_if(F.col(name) & (F.col("own") == own)).alias(f"{side}{name}") for side, own in (("", True), ("OPP_", False)) for name in counts]
    both = ev.groupBy("on.season", F.col("side").alias("team_id"), "on.group_id").agg(*totals)
    keys = ["season", "team_id", "group_id"]

    def factors(own: str, other: str) -> list[Column]:
        of = lambda name: F.col(f"{own}{name}")
        poss = of("FGA") + 0.44 * of("FTA") - of("OREB") + of("TOV")
        return [
            poss.alias(f"{own}POSS"), ratio(of("FGM") + 0.5 * of("FG3M"), of("FGA")).alias(f"{own}EFG_PCT"), ratio(of("TOV"), poss).alias(f"{own}TOV_PCT"),
            ratio(of("OREB"), of("OREB") + F.col(f"{other}DREB")).alias(f"{own}OREB_PCT"), ratio(of("FTA"), of("FGA")).alias(f"{own}FTA_RATE"),
        ]

    return both.select(*keys, "FGA", *factors("", "OPP_"), *factors("OPP_", "")).drop("OPP_POSS")
