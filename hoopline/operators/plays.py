"""Play-by-play operators: running score, clutch time, stints, lineups, on/off.

Plays are cleaned once per query: leading zeros restored, one event per
(game_id, eventnum), and the table hash-partitioned by game so that
de-duplication and every per-game window share a single exchange. A game is
a naturally bounded unit (a few hundred events), so per-game windows and the
per-team substitution lists never grow with the size of the archive.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopline.functions.columns import clock_seconds, elapsed_tenths, pad_game_id, season_type_digit
from hoopline.operators.facts import played, ratio
from hoopline.operators.filters import filter_plays
from hoopline.operators.tasks import task_count

SHOT_KINDS = ["made_shot", "missed_shot", "free_throw_made", "free_throw_missed"]
CLUTCH_PERIOD = 4
CLUTCH_SECONDS = 300
CLUTCH_MARGIN = 5


def clean_plays(plays: DataFrame) -> DataFrame:
    """One event per (game_id, eventnum), game IDs padded, hash-partitioned by game.

    Rows sharing (game_id, eventnum) are copies, so a hash ``distinct`` over
    the (already narrowed) columns removes them; it needs no exchange beyond
    the game partitioning that the per-game windows reuse. The number of
    partitions follows the rows, so that a task's memory does not grow.
    """
    p = plays.withColumn("game_id", pad_game_id("game_id"))
    return p.repartition(task_count(plays), "game_id").distinct()


def _game_order(rows_before: bool = False):
    w = Window.partitionBy("game_id").orderBy("eventnum")
    return w.rowsBetween(Window.unboundedPreceding, -1 if rows_before else 0)


def with_score(events: DataFrame) -> DataFrame:
    """Add home/away score after each event and the margin before it."""
    home_pts = F.when(F.col("is_home"), F.col("pts")).otherwise(0)
    away_pts = F.when(~F.col("is_home"), F.col("pts")).otherwise(0)
    after = _game_order(False)
    ev = events.withColumn("_hp", home_pts).withColumn("_ap", away_pts)
    ev = ev.withColumn("home_score", F.sum("_hp").over(after)).withColumn("away_score", F.sum("_ap").over(after))
    ev = ev.withColumn("margin_before", (F.col("home_score") - F.col("_hp")) - (F.col("away_score") - F.col("_ap")))
    return ev.drop("_hp", "_ap")


def running_score(plays: DataFrame) -> DataFrame:
    ev = with_score(clean_plays(plays.select("game_id", "eventnum", "period", "pctimestring", "is_home", "pts")))
    return ev.select(
        "game_id", "eventnum", "period", "pctimestring",
        F.col("home_score").cast("bigint"), F.col("away_score").cast("bigint"),
        (F.col("home_score") - F.col("away_score")).cast("bigint").alias("margin"),
    )


# Clutch time windows offered by the statistics requests, in seconds left.
CLUTCH_TIMES = {
    "Last 5 Minutes": 300, "Last 4 Minutes": 240, "Last 3 Minutes": 180, "Last 2 Minutes": 120,
    "Last 1 Minute": 60, "Last 30 Seconds": 30, "Last 10 Seconds": 10,
}
AHEAD_BEHIND = ["Ahead or Behind", "Behind or Tied", "Ahead or Tied"]


def clutch_flag(period="period", clock="pctimestring", margin_before="margin_before", seconds: int = CLUTCH_SECONDS,
                point_diff: int = CLUTCH_MARGIN, ahead_behind: str = "Ahead or Behind"):
    """Late and close: period 4 or later, at most ``seconds`` left, margin before within ``point_diff``.

    ``ahead_behind`` narrows the margin to the acting team's view: behind or
    tied, or ahead or tied.
    """
    flag = (
        (F.col(period) >= CLUTCH_PERIOD)
        & (clock_seconds(clock) <= seconds)
        & (F.abs(F.col(margin_before)) <= point_diff)
    )
    if ahead_behind == "Ahead or Behind":
        return flag
    team_margin = F.when(F.col("is_home"), F.col(margin_before)).otherwise(-F.col(margin_before))
    side = team_margin <= 0 if ahead_behind == "Behind or Tied" else team_margin >= 0
    return flag & F.col("is_home").isNotNull() & side


def clutch_events(plays: DataFrame, clutch_time: str = "Last 5 Minutes", point_diff: int = CLUTCH_MARGIN,
                  ahead_behind: str = "Ahead or Behind") -> DataFrame:
    """Regular-season events with the clutch flag (late, close play)."""
    ev = clean_plays(plays.select("season", "game_id", "eventnum", "period", "pctimestring", "team_id", "is_home",
                                  "player_id", "kind", "pts"))
    ev = ev.where(season_type_digit("game_id") == "2")
    ev = with_score(ev)
    flag = clutch_flag(seconds=CLUTCH_TIMES[clutch_time], point_diff=point_diff, ahead_behind=ahead_behind)
    return ev.withColumn("is_clutch", F.coalesce(flag, F.lit(False)))


def player_clutch_stats(plays: DataFrame, clutch_time: str = "Last 5 Minutes", point_diff: int = CLUTCH_MARGIN,
                        ahead_behind: str = "Ahead or Behind") -> DataFrame:
    """Per (season, player, team): scoring and event counts in clutch time (defaults: last 5 minutes, 5 points)."""
    if ahead_behind not in AHEAD_BEHIND:
        raise ValueError(f"ahead_behind must be one of {AHEAD_BEHIND}")
    ev = clutch_events(plays, clutch_time, point_diff, ahead_behind).where(
        F.col("is_clutch") & F.col("player_id").isNotNull())
    k = F.col("kind")
    agg = ev.groupBy("season", "player_id", "team_id").agg(
        F.count_distinct("game_id").alias("GP"),
        F.sum("pts").alias("PTS"),
        F.count_if(k == "made_shot").alias("FGM"),
        F.count_if(k.isin("made_shot", "missed_shot")).alias("FGA"),
        F.count_if((k == "made_shot") & (F.col("pts") == 3)).alias("FG3M"),
        F.count_if(k == "free_throw_made").alias("FTM"),
        F.count_if(k.isin("free_throw_made", "free_throw_missed")).alias("FTA"),
        F.count_if(k == "rebound").alias("REB"),
        F.count_if(k == "turnover").alias("TOV"),
        F.count_if(k == "foul").alias("PF"),
    )
    return agg.select("season", "player_id", "team_id", "GP", "PTS", "FGM", "FGA", ratio("FGM", "FGA").alias("FG_PCT"),
                      "FG3M", "FTM", "FTA", "REB", "TOV", "PF")


def ranged_box_points(plays: DataFrame, start_period=1, end_period=10, range_type=2, start_range=0,
                      end_range=14400) -> DataFrame:
    """Shooting box numbers rebuilt from plays inside a period and time range; player and team rows."""
    ev = plays.distinct().withColumn("game_id", pad_game_id("game_id"))
    ev = filter_plays(ev, start_period, end_period, range_type, start_range, end_range)
    ev = ev.where(F.col("kind").isin(SHOT_KINDS) & F.col("player_id").isNotNull())
    k = F.col("kind")
    agg = ev.groupingSets([["game_id", "team_id", "player_id"], ["game_id", "team_id"]], "game_id", "team_id", "player_id").agg(
        F.sum("pts").alias("PTS"),
        F.count_if(k == "made_shot").alias("FGM"),
        F.count_if(k.isin("made_shot", "missed_shot")).alias("FGA"),
        F.count_if(k == "free_throw_made").alias("FTM"),
        F.count_if(k.isin("free_throw_made", "free_throw_missed")).alias("FTA"),
    )
    return agg.select("game_id", "team_id", "player_id", "PTS", "FGM", "FGA", "FTM", "FTA")


# ---------------------------------------------------------------- stints


def starters(box_scores: DataFrame) -> DataFrame:
    """Per (game, team): the sorted five starters; teams without exactly five are dropped."""
    lines = box_scores.where(F.coalesce(F.length("start_position"), F.lit(0)) > 0)
    s = lines.withColumn("game_id", pad_game_id("game_id")).groupBy("game_id", "team_id").agg(F.array_sort(F.collect_set("player_id")).alias("starters"))
    return s.where(F.size("starters") == 5)


STINT_COLUMNS = ["season", "game_id", "eventnum", "period", "pctimestring", "team_id", "is_home", "player_id", "kind",
                 "pts", "sub_in_id"]


def _stint_events(plays: DataFrame, regular_only: bool = False) -> DataFrame:
    """Events with running score, clutch flag and elapsed seconds, partitioned by game."""
    ev = clean_plays(plays.select(*STINT_COLUMNS))
    if regular_only:
        ev = ev.where(season_type_digit("game_id") == "2")
    ev = with_score(ev)
    ev = ev.withColumn("elapsed_s", elapsed_tenths("period", "pctimestring") / 10.0)
    return ev.withColumn("is_clutch", F.coalesce(clutch_flag(), F.lit(False)))


# Fold of a team's substitutions over its five: a substitution counts when the
# player leaving is on court and the player entering is not; it closes the
# current stint and opens the next with the new five.
_FOLD = """aggregate(subs,
    named_struct('fives', array(starters), 'cuts', slice(subs, 1, 0)),
    (acc, s) -> CASE
      WHEN array_contains(element_at(acc.fives, -1), s.out_id) AND s.in_id IS NOT NULL
           AND NOT array_contains(element_at(acc.fives, -1), s.in_id)
      THEN named_struct(
        'fives', concat(acc.fives, array(array_sort(concat(array_remove(element_at(acc.fives, -1), s.out_id), array(s.in_id))))),
        'cuts', concat(acc.cuts, array(s)))
      ELSE acc END)"""

# A team's points so far at the start of each stint and, last, at the end of
# the game. A substitution without an event number parts no points.
_SO_FAR = """concat(
    array(named_struct('pf', 0L, 'pa', 0L, 'cf', 0L, 'ca', 0L)),
    transform(filter(fold.cuts, c -> c.eventnum IS NOT NULL), c -> c.so_far),
    array_repeat(total, 1 + size(filter(fold.cuts, c -> c.eventnum IS NULL))))"""


def _with_points_so_far(events: DataFrame) -> DataFrame:
    """Add ``so_far``: points for and against the event's team, and their clutch parts, after the game's first event."""
    first = F.min("eventnum").over(Window.partitionBy("game_id"))
    counts = F.col("team_id").isNotNull() & (F.col("eventnum") > first)
    ev = events.withColumn("_p", F.when(counts, F.col("pts")).otherwise(0))
    ev = ev.withColumn("_c", F.when(F.col("is_clutch"), F.col("_p")).otherwise(0))
    game = Window.partitionBy("game_id").orderBy("eventnum")
    team = Window.partitionBy("game_id", "team_id").orderBy("eventnum")
    so_far = lambda c, over: F.coalesce(F.sum(c).over(over), F.lit(0))
    ev = ev.withColumn("_game_p", so_far("_p", game)).withColumn("_game_c", so_far("_c", game))
    ev = ev.withColumn("_team_p", so_far("_p", team)).withColumn("_team_c", so_far("_c", team))
    return ev.withColumn("so_far", F.struct(
        F.col("_team_p").alias("pf"), (F.col("_game_p") - F.col("_team_p")).alias("pa"),
        F.col("_team_c").alias("cf"), (F.col("_game_c") - F.col("_team_c")).alias("ca"),
    ))


def on_court_stints(plays: DataFrame, box_scores: DataFrame, regular_only: bool = False) -> DataFrame:
    """One row per (game, team, stint): the five on court, seconds, points for and against.

    A team's stint k runs from its (k-1)-th substitution (or the game's first
    event) to its k-th substitution (or the game's last event). Plays are
    shuffled once, by game. Every event carries its team's points so far, so a
    stint's points are the difference between two substitutions. Per game, the
    first and last event and each team's points and substitutions, a bounded
    list, are gathered; per team, the fives and the stint boundaries are folded
    in-row from the starters. Also carries ``clutch_for`` and
    ``clutch_against``, the points of clutch events inside the stint, and the
    events at its start and end.
    """
    ev = _with_points_so_far(_stint_events(plays, regular_only))
    sub = F.when((F.col("kind") == "substitution") & F.col("team_id").isNotNull(),
                 F.struct("eventnum", "elapsed_s", F.col("player_id").alias("out_id"), F.col("sub_in_id").alias("in_id"), "so_far"))
    at = F.struct("eventnum", "elapsed_s")
    per_team = ev.groupBy("game_id", "team_id").agg(
        F.first("season").alias("season"), F.min_by(at, "eventnum").alias("first_ev"), F.max_by(at, "eventnum").alias("last_ev"),
        F.array_sort(F.collect_list(sub)).alias("subs"), F.coalesce(F.sum("_p"), F.lit(0)).alias("p"), F.coalesce(F.sum("_c"), F.lit(0)).alias("c"),
    )
    per_game = per_team.groupBy("game_id").agg(
        F.first("season").alias("season"), F.min_by("first_ev", "first_ev.eventnum").alias("first_ev"),
        F.max_by("last_ev", "last_ev.eventnum").alias("last_ev"),
        F.collect_list(F.struct("team_id", "subs", "p", "c")).alias("sides"), F.sum("p").alias("game_p"), F.sum("c").alias("game_c"),
    )
    teams = starters(box_scores).join(per_game, "game_id", "inner")
    own = F.get(F.filter("sides", lambda x: x["team_id"] == F.col("team_id")), F.lit(0))
    teams = teams.withColumn("own", own).drop("sides")
    p, c = F.coalesce("own.p", F.lit(0)), F.coalesce("own.c", F.lit(0))
    total = F.struct(p.alias("pf"), (F.col("game_p") - p).alias("pa"), c.alias("cf"), (F.col("game_c") - c).alias("ca"))
    teams = teams.withColumn("subs", F.coalesce("own.subs", F.array().cast(per_team.schema["subs"].dataType)))
    teams = teams.withColumn("total", total).withColumn("fold", F.expr(_FOLD)).withColumn("so_far", F.expr(_SO_FAR))
    bound = F.transform("fold.cuts", lambda x: F.struct(x["eventnum"].alias("eventnum"), x["elapsed_s"].alias("elapsed_s")))
    stints = teams.select(
        "season", "game_id", "team_id",
        F.posexplode(F.arrays_zip(
            F.col("fold.fives").alias("players"), F.concat(F.array("first_ev"), bound).alias("s"), F.concat(bound, F.array("last_ev")).alias("e"),
            F.slice("so_far", F.lit(1), F.size("fold.fives")).alias("p"), F.slice("so_far", F.lit(2), F.size("fold.fives")).alias("q"),
        )).alias("i", "z"),
    )
    points = lambda name: F.col(f"z.q.{name}") - F.col(f"z.p.{name}")
    return stints.select(
        "season", "game_id", "team_id", (F.col("i") + 1).cast("int").alias("stint"),
        F.col("z.players").alias("players"),
        (F.col("z.e.elapsed_s") - F.col("z.s.elapsed_s")).alias("seconds"),
        points("pf").alias("pts_for"), points("pa").alias("pts_against"),
        points("cf").alias("clutch_for"), points("ca").alias("clutch_against"),
        F.col("z.s.eventnum").alias("start_event"), F.col("z.e.eventnum").alias("end_event"),
    )


def group_id(players_col) -> F.Column:
    """Sorted player IDs joined and wrapped by hyphens: '-11-205-7001-'."""
    ids = F.transform(F.array_sort(players_col), lambda p: p.cast("string"))
    return F.concat(F.lit("-"), F.array_join(ids, "-"), F.lit("-"))


def _group_totals(groups: DataFrame) -> DataFrame:
    per_game = groups.groupBy("season", "team_id", "group_id", "game_id").agg(
        F.sum("seconds").alias("_s"), F.sum("pts_for").alias("_f"), F.sum("pts_against").alias("_a"))
    agg = per_game.groupBy("season", "team_id", "group_id").agg(
        F.count(F.lit(1)).alias("GP"), (F.sum("_s") / 60.0).alias("MIN"),
        F.sum("_f").alias("PTS"), F.sum("_a").alias("OPP_PTS"))
    return agg.withColumn("PLUS_MINUS", F.col("PTS") - F.col("OPP_PTS"))


def lineup_stats(stints: DataFrame) -> DataFrame:
    """Five-player groups: games, minutes, points for and against, plus-minus."""
    g = stints.withColumn("group_id", group_id(F.col("players")))
    return _group_totals(g)


def lineup_groups(stints: DataFrame, quantity: int) -> DataFrame:
    """Groups of ``quantity`` players (2 to 5) inside each stint's five.

    The subsets come from a fixed table of index combinations of five (at
    most ten per stint), so a stint never expands beyond that.
    """
    if not 2 <= quantity <= 5:
        raise ValueError("group quantity must be between 2 and 5")
    combos = F.array(*[F.array(*[F.lit(i) for i in c]) for c in combinations(range(5), quantity)])
    subsets = F.transform(combos, lambda idx: F.transform(idx, lambda i: F.element_at(F.col("players"), i + 1)))
    g = stints.where(F.size("players") == 5).withColumn("players", F.array_sort("players")).select(
        "season", "team_id", "game_id", "seconds", "pts_for", "pts_against", F.explode(subsets).alias("group"))
    g = g.withColumn("group_id", group_id(F.col("group")))
    return _group_totals(g)


def lineup_duos(stints: DataFrame) -> DataFrame:
    """Two-player pairs inside each stint's five (ten per stint)."""
    return lineup_groups(stints, 2)


def team_clutch_totals(plays: DataFrame) -> DataFrame:
    """Clutch points for and against per (season, team_id), from the scoring events of its regular-season games."""
    clutch = F.sum(F.when(F.col("is_clutch"), F.col("pts")).otherwise(0))
    teams = clutch_events(plays).where(F.col("team_id").isNotNull()).groupBy("season", "game_id", "team_id").agg(clutch.alias("own"))
    game = F.sum("own").over(Window.partitionBy("season", "game_id"))  # two teams a game
    return teams.withColumn("other", game - F.col("own")).groupBy("season", "team_id").agg(
        F.sum("own").alias("team_for"), F.sum("other").alias("team_against"))


def on_off_splits(stints: DataFrame, box_scores: DataFrame, plays: DataFrame) -> DataFrame:
    """Clutch points for and against per player with the player on and off court.

    On-court sums come from the stints. The team's totals come from the events
    themselves, so that games whose fives are unknown count as off court, and
    off-court values are the totals minus the on-court sums.
    """
    keys = ["season", "team_id", "player_id"]
    on = stints.select("season", "team_id", F.explode("players").alias("player_id"), "clutch_for", "clutch_against")
    on = on.groupBy(*keys).agg(F.sum("clutch_for").alias("on_for"), F.sum("clutch_against").alias("on_against"))
    roster = played(box_scores).select(*keys).distinct()
    both = roster.join(on, keys, "left").join(team_clutch_totals(plays), ["season", "team_id"], "left")
    both = both.fillna(0, ["on_for", "on_against", "team_for", "team_against"])
    split = lambda name, scored, allowed: [
        scored.cast("bigint").alias(f"{name}_PTS_FOR"), allowed.cast("bigint").alias(f"{name}_PTS_AGAINST"),
        (scored - allowed).cast("bigint").alias(f"{name}_PLUS_MINUS")]
    on_for, on_against = F.col("on_for"), F.col("on_against")
    return both.select(
        *keys, *split("ON", on_for, on_against), *split("OFF", F.col("team_for") - on_for, F.col("team_against") - on_against))


def approx_distinct_lineups(stints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct five-player units per (season, team) with HyperLogLog++."""
    g = stints.withColumn("group_id", group_id(F.col("players")))
    return g.groupBy("season", "team_id").agg(F.approx_count_distinct("group_id", rsd).cast("bigint").alias("lineups_approx"))
