"""Team and game statistics: box scores, ratings, logs, splits and standings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopline.functions.columns import is_home_matchup, is_road_matchup, minutes_played, pad_game_id, text_date
from hoopline.operators.facts import (
    box_lines,
    played,
    ratio,
    regular_season,
    schedule_home_away,
    schedule_rows,
    scored_games,
    team_game_totals,
    with_opponent,
)
from hoopline.operators.player_stats import game_leaders
from hoopline.operators.running import latest_before, previous_row, running_sums
from hoopline.sources.tables import BOX_COUNTS

BOX_SCORE_COUNTS = [c for c in BOX_COUNTS]


def box_score(box_scores: DataFrame) -> DataFrame:
    """Every player line plus one total row per (game, team) with player_id null.

    One pass: a window over each (game, team), which the game partitioning
    of the box lines already serves, carries the team totals, and the
    team's first line also emits the total row.
    """
    lines = box_lines(box_scores).withColumn("MIN", minutes_played("min"))
    cols = ["MIN"] + [c.upper() for c in BOX_SCORE_COUNTS]
    lines = lines.select("game_id", "team_id", "player_id", "MIN", *[F.col(c).alias(c.upper()) for c in BOX_SCORE_COUNTS])
    team = Window.partitionBy("game_id", "team_id")
    first = Window.partitionBy("game_id", "team_id").orderBy(F.col("player_id").asc_nulls_first(), *cols)
    lines = lines.withColumn("_first", F.row_number().over(first) == 1)
    for c in cols:
        lines = lines.withColumn(f"_t_{c}", F.sum(c).over(team))
    player_row = F.struct(F.col("player_id").alias("player_id"), *[F.col(c).alias(c) for c in cols])
    team_row = F.struct(F.lit(None).cast("bigint").alias("player_id"), *[F.col(f"_t_{c}").alias(c) for c in cols])
    rows = lines.select("game_id", "team_id", F.explode(
        F.array(player_row, F.when(F.col("_first"), team_row))).alias("r")).where(F.col("r").isNotNull())
    return rows.select("game_id", "team_id", "r.*")


def _team_games_all_lines(box_scores: DataFrame) -> DataFrame:
    """Per (season, game, team): sums over all lines (unplayed lines add nothing)."""
    lines = box_lines(box_scores).withColumn("_min", minutes_played("min"))
    return lines.groupBy("season", "game_id", "team_id").agg(
        F.sum("_min").alias("MIN"), *[F.sum(c).alias(c.upper()) for c in BOX_COUNTS]
    )


def _poss(prefix: str = ""):
    p = prefix
    return F.col(f"{p}FGA") + 0.44 * F.col(f"{p}FTA") - F.col(f"{p}OREB") + F.col(f"{p}TOV")


def advanced_box_score(box_scores: DataFrame) -> DataFrame:
    """Per (game, team): possessions, ratings, pace, shooting and rate stats."""
    tg = _team_games_all_lines(box_scores)
    opp_cols = ["PTS", "FGA", "FTA", "OREB", "DREB", "TOV"]
    j = with_opponent(tg, opp_cols)
    j = j.withColumn("POSS", _poss()).withColumn("OPP_POSS", _poss("OPP_"))
    off = ratio(100 * F.col("PTS"), "POSS")
    de = ratio(100 * F.col("OPP_PTS"), "OPP_POSS")
    return j.select(
        "game_id", "team_id", F.col("POSS").cast("double").alias("POSS"),
        off.alias("OFF_RATING"), de.alias("DEF_RATING"), (off - de).alias("NET_RATING"),
        ratio(48 * F.col("POSS"), F.col("MIN") / 5).alias("PACE"),
        ratio(F.col("FGM") + 0.5 * F.col("FG3M"), "FGA").alias("EFG_PCT"),
        ratio("PTS", 2 * (F.col("FGA") + 0.44 * F.col("FTA"))).alias("TS_PCT"),
        ratio("OREB", F.col("OREB") + F.col("OPP_DREB")).alias("OREB_PCT"),
        ratio("DREB", F.col("DREB") + F.col("OPP_OREB")).alias("DREB_PCT"),
        ratio("TOV", "POSS").alias("TOV_PCT"),
        ratio("FTA", "FGA").alias("FTA_RATE"),
    )


def team_measure_families(box_scores: DataFrame) -> DataFrame:
    """Per (season, team): ratings and four factors from season sums (regular season, both sides known)."""
    tg = regular_season(_team_games_all_lines(box_scores))
    cols = ["PTS", "FGM", "FGA", "FG3M", "FTA", "OREB", "DREB", "TOV"]
    j = with_opponent(tg, cols).where(F.col("opp_team_id").isNotNull())
    sums = j.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("GP"), F.sum("MIN").alias("MIN"),
        *[F.sum(c).alias(c) for c in cols], *[F.sum(f"OPP_{c}").alias(f"OPP_{c}") for c in cols],
    )
    s = sums.withColumn("POSS", _poss()).withColumn("OPP_POSS", _poss("OPP_"))
    off = ratio(100 * F.col("PTS"), "POSS")
    de = ratio(100 * F.col("OPP_PTS"), "OPP_POSS")
    return s.select(
        "season", "team_id", "GP", off.alias("OFF_RATING"), de.alias("DEF_RATING"), (off - de).alias("NET_RATING"),
        ratio(48 * F.col("POSS"), F.col("MIN") / 5).alias("PACE"),
        ratio(F.col("FGM") + 0.5 * F.col("FG3M"), "FGA").alias("EFG_PCT"),
        ratio("FTA", "FGA").alias("FTA_RATE"),
        ratio("TOV", "POSS").alias("TM_TOV_PCT"),
        ratio("OREB", F.col("OREB") + F.col("OPP_DREB")).alias("OREB_PCT"),
        ratio(F.col("OPP_FGM") + 0.5 * F.col("OPP_FG3M"), "OPP_FGA").alias("OPP_EFG_PCT"),
        ratio("OPP_FTA", "OPP_FGA").alias("OPP_FTA_RATE"),
        ratio("OPP_TOV", "OPP_POSS").alias("OPP_TOV_PCT"),
        ratio("OPP_OREB", F.col("OPP_OREB") + F.col("DREB")).alias("OPP_OREB_PCT"),
    )


def team_season_stats(box_scores: DataFrame, team_games: DataFrame) -> DataFrame:
    """Per (season, team): record, totals, percentages, opponent points and plus-minus."""
    tg = regular_season(team_game_totals(box_lines(box_scores)))
    j = with_opponent(tg, ["PTS"])
    sched = schedule_rows(team_games).select(F.col("game_id").alias("_g"), F.col("team_id").alias("_t"), "wl")
    j = j.join(sched, (F.col("game_id") == F.col("_g")) & (F.col("team_id") == F.col("_t")), "left")
    count_cols = ["FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST", "TOV", "STL", "BLK", "PF", "PTS"]
    has_opp = F.col("opp_team_id").isNotNull()
    agg = j.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("GP"),
        F.count_if(F.col("wl") == "W").alias("W"),
        F.count_if(F.col("wl") == "L").alias("L"),
        F.sum("MIN").alias("MIN"),
        *[F.sum(c).alias(c) for c in count_cols],
        F.sum(F.when(has_opp, F.col("OPP_PTS"))).alias("OPP_PTS"),
        F.sum(F.when(has_opp, F.col("PTS") - F.col("OPP_PTS"))).alias("PLUS_MINUS"),
    )
    return agg.select(
        "season", "team_id", "GP", "W", "L", ratio("W", F.col("W") + F.col("L")).alias("W_PCT"), "MIN",
        "FGM", "FGA", ratio("FGM", "FGA").alias("FG_PCT"), "FG3M", "FG3A", ratio("FG3M", "FG3A").alias("FG3_PCT"),
        "FTM", "FTA", ratio("FTM", "FTA").alias("FT_PCT"),
        "OREB", "DREB", "REB", "AST", "TOV", "STL", "BLK", "PF", "PTS", "OPP_PTS", "PLUS_MINUS",
    )


def find_games(team_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Game-finder rows: schedule columns plus the team's summed played box lines."""
    rows = team_games.distinct().withColumn("_pg", pad_game_id("game_id"))
    tg = team_game_totals(box_lines(box_scores))
    tg = with_opponent(tg, ["PTS"]).drop("season")
    j = rows.join(tg, (F.col("_pg") == tg["game_id"]) & (rows["team_id"] == tg["team_id"]), "left")
    return j.select(
        rows["season_id"], rows["team_id"], "team_abbreviation", "team_name", rows["game_id"], "game_date", "matchup", "wl",
        "MIN", "FGM", "FGA", ratio("FGM", "FGA").alias("FG_PCT"), "FG3M", "FG3A", ratio("FG3M", "FG3A").alias("FG3_PCT"),
        "FTM", "FTA", ratio("FTM", "FTA").alias("FT_PCT"),
        "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS",
        (F.col("PTS") - F.col("OPP_PTS")).alias("PLUS_MINUS"),
    )


def _regular_schedule(team_games: DataFrame) -> DataFrame:
    return team_games.where(F.col("season_type") == "Regular Season").distinct()


def team_game_log(team_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Per regular-season team game: result, points and the record to date."""
    rows = _regular_schedule(team_games).withColumn("game_date", text_date("game_date"))
    rows = rows.withColumn("_w", (F.col("wl") == "W").cast("int")).withColumn("_l", (F.col("wl") == "L").cast("int"))
    rows = rows.fillna(0, ["_w", "_l"])
    run = running_sums(rows, ["season", "team_id"], "game_date", "game_id", ["_w", "_l"])
    pts = box_lines(box_scores).groupBy("game_id", "team_id").agg(F.sum("pts").alias("PTS"))
    pts = pts.select(F.col("game_id").alias("_g"), F.col("team_id").alias("_t"), "PTS")
    run = run.withColumn("_pg", pad_game_id("game_id"))
    j = run.join(pts, (F.col("_pg") == F.col("_g")) & (F.col("team_id") == F.col("_t")), "left")
    return j.select(
        "season", "team_id", "game_id", "game_date", "matchup", "wl", "PTS",
        F.col("run__w").cast("bigint").alias("W"), F.col("run__l").cast("bigint").alias("L"),
        ratio("run__w", F.col("run__w") + F.col("run__l")).alias("W_PCT"),
    )


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]


def team_splits(team_games: DataFrame, box_scores: DataFrame, all_star_month: int = 2, all_star_day: int = 16) -> DataFrame:
    """Season record and points split six ways (overall, location, result, month, All-Star break, rest)."""
    log = team_game_log(team_games, box_scores).select("season", "team_id", "game_id", "game_date", "matchup", "wl", "PTS")
    prev = previous_row(log, ["season", "team_id"], "game_date", "game_id", ["game_date"], prefix="prev_")
    rest = F.greatest(F.datediff("game_date", "prev_game_date") - 1, F.lit(0))
    rest_group = (
        F.when(F.col("prev_game_date").isNull(), None)
        .when(rest == 0, "0 Days Rest").when(rest == 1, "1 Day Rest").when(rest == 2, "2 Days Rest")
        .otherwise("3+ Days Rest")
    )
    second_year = F.substring("season", 1, 4).cast("int") + 1
    break_date = F.make_date(second_year, F.lit(all_star_month), F.lit(all_star_day))
    month_name = F.when(F.col("game_date").isNotNull(),
                        F.try_element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month("game_date")))
    groups = F.array(
        F.struct(F.lit("Overall").alias("group_set"), F.lit("Overall").alias("group_value")),
        F.struct(F.lit("Location").alias("group_set"),
                 F.when(is_home_matchup("matchup"), "Home").when(is_road_matchup("matchup"), "Road").alias("group_value")),
        F.struct(F.lit("WinsLosses").alias("group_set"),
                 F.when(F.col("wl") == "W", "Wins").when(F.col("wl") == "L", "Losses").alias("group_value")),
        F.struct(F.lit("Month").alias("group_set"), month_name.alias("group_value")),
        F.struct(F.lit("PrePostAllStar").alias("group_set"),
                 F.when(F.col("game_date") < break_date, "Pre All-Star").otherwise("Post All-Star").alias("group_value")),
        F.struct(F.lit("DaysRest").alias("group_set"), rest_group.alias("group_value")),
    )
    long = prev.select("season", "team_id", "wl", "PTS", F.explode(groups).alias("g")).where(F.col("g.group_value").isNotNull())
    agg = long.groupBy("season", "team_id", F.col("g.group_set").alias("group_set"), F.col("g.group_value").alias("group_value")).agg(
        F.count(F.lit(1)).alias("GP"), F.count_if(F.col("wl") == "W").alias("W"), F.count_if(F.col("wl") == "L").alias("L"),
        F.sum("PTS").alias("PTS"),
    )
    return agg.select("season", "team_id", "group_set", "group_value", "GP", "W", "L",
                      ratio("W", F.col("W") + F.col("L")).alias("W_PCT"), "PTS")


def _conference_records(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    rows = _regular_schedule(team_games)
    conf = teams.where(F.col("conference").isNotNull()).select(F.col("team_id").alias("_t"), "conference")
    return rows.join(conf, F.col("team_id") == F.col("_t"), "inner").drop("_t")


def _conf_rank(df: DataFrame, part: list[str]) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.col("W_PCT").desc_nulls_last(), F.col("W").desc(), F.col("team_id").asc())
    return df.withColumn("CONF_RANK", F.row_number().over(w).cast("int"))


def conference_standings(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Final regular-season standings per conference, with rank and games behind."""
    rows = _conference_records(team_games, teams)
    rec = rows.groupBy("season", "conference", "team_id").agg(
        F.count_if(F.col("wl") == "W").alias("W"), F.count_if(F.col("wl") == "L").alias("L")
    ).withColumn("W_PCT", ratio("W", F.col("W") + F.col("L")))
    ranked = _conf_rank(rec, ["season", "conference"])
    # The leader's record rides along a window over the conference (bounded by its teams).
    conf = Window.partitionBy("season", "conference").orderBy("CONF_RANK")
    ranked = ranked.withColumn("_lw", F.first("W").over(conf)).withColumn("_ll", F.first("L").over(conf))
    gb = ((F.col("_lw") - F.col("W")) + (F.col("L") - F.col("_ll"))) / 2.0
    return ranked.select("season", "conference", "team_id", "W", "L", "W_PCT", "CONF_RANK", gb.alias("GAMES_BEHIND"))


def standings_by_date(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Conference standings as of every date with regular-season games.

    Each team's record is pre-aggregated per day, cumulated over days, and
    carried forward to dates on which it did not play; the per-date output
    is the product of a season's dates and teams, which is the report itself.
    """
    rows = _conference_records(team_games, teams).withColumn("game_date", text_date("game_date"))
    daily = rows.groupBy("season", "conference", "team_id", "game_date").agg(
        F.count_if(F.col("wl") == "W").alias("_dw"), F.count_if(F.col("wl") == "L").alias("_dl")
    )
    # Days on which only teams without a conference played count too.
    dates = _regular_schedule(team_games).select("season", text_date("game_date").alias("as_of")).distinct()
    season_teams = rows.select("season", "conference", "team_id").distinct()
    grid = season_teams.join(dates, "season")
    # Each (team, as_of) takes the daily rows dated on or before it: the grid
    # rows and the daily rows are unioned and cumulated in date order per team.
    marks = grid.select("season", "conference", "team_id", F.col("as_of").alias("d"), F.lit(0).alias("_dw"),
                        F.lit(0).alias("_dl"), F.lit(1).alias("_is_grid"))
    games = daily.select("season", "conference", "team_id", F.col("game_date").alias("d"), "_dw", "_dl",
                         F.lit(0).alias("_is_grid"))
    both = marks.unionByName(games)
    w = Window.partitionBy("season", "team_id").orderBy("d", "_is_grid").rowsBetween(Window.unboundedPreceding, 0)
    cum = both.withColumn("W", F.sum("_dw").over(w)).withColumn("L", F.sum("_dl").over(w)).where(F.col("_is_grid") == 1)
    cum = cum.select("season", F.col("d").alias("as_of"), "team_id", "conference", F.col("W").cast("bigint").alias("W"),
                     F.col("L").cast("bigint").alias("L")).withColumn("W_PCT", ratio("W", F.col("W") + F.col("L")))
    ranked = _conf_rank(cum, ["season", "as_of", "conference"])
    return ranked.select("season", "as_of", "team_id", "conference", "W", "L", "W_PCT", "CONF_RANK")


def scoreboard(team_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Every game with score, the teams' previous meeting and the season series before it.

    Windows run over a pair of teams: a pair meets a few times a season, so
    its partition stays small even when one of the two plays very often.
    """
    g = scored_games(team_games, box_scores)
    both = F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
    lo, hi = F.least("home_team_id", "away_team_id"), F.greatest("home_team_id", "away_team_id")
    # A game with a missing side is a pair of its own, so such games never share a task.
    g = g.withColumn("_lo", F.when(both, lo).otherwise(F.xxhash64("game_id"))).withColumn("_hi", F.when(both, hi))
    pair = Window.partitionBy("_lo", "_hi").orderBy("game_date", "game_id")
    scored = both & F.col("home_pts").isNotNull() & F.col("away_pts").isNotNull()
    home_won = F.when(scored & (F.col("home_pts") > F.col("away_pts")), 1).otherwise(0)
    away_won = F.when(scored & (F.col("away_pts") > F.col("home_pts")), 1).otherwise(0)
    lo_won = F.when(F.col("home_team_id") == F.col("_lo"), home_won).otherwise(away_won)
    hi_won = F.when(F.col("home_team_id") == F.col("_lo"), away_won).otherwise(home_won)
    season_pair = Window.partitionBy("season", "_lo", "_hi").orderBy("game_date", "game_id").rowsBetween(
        Window.unboundedPreceding, -1)
    g = g.withColumn("_low", lo_won).withColumn("_hiw", hi_won)
    g = g.withColumn("last_meeting_game_id", F.when(both, F.lag("game_id").over(pair)))
    g = g.withColumn("last_meeting_date", F.when(both, F.lag("game_date").over(pair)))
    g = g.withColumn("_lo_before", F.coalesce(F.sum("_low").over(season_pair), F.lit(0)))
    g = g.withColumn("_hi_before", F.coalesce(F.sum("_hiw").over(season_pair), F.lit(0)))
    home_w = F.when(F.col("home_team_id") == F.col("_lo"), F.col("_lo_before")).otherwise(F.col("_hi_before"))
    away_w = F.when(F.col("home_team_id") == F.col("_lo"), F.col("_hi_before")).otherwise(F.col("_lo_before"))
    return g.select(
        "season", "game_id", "game_date", "home_team_id", "away_team_id", "home_pts", "away_pts",
        "last_meeting_game_id", "last_meeting_date",
        F.when(both, home_w).cast("bigint").alias("home_series_wins"),
        F.when(both, away_w).cast("bigint").alias("away_series_wins"),
    )


def leaders_wide(box_scores: DataFrame) -> DataFrame:
    """Per (game, team): player and value of the leader in points, rebounds and assists."""
    of = lambda stat, c: F.max(F.when(F.col("stat") == stat.upper(), F.col(c)))
    columns = [of(stat, c).alias(f"{stat}_{name}") for stat in ("pts", "reb", "ast") for c, name in (("player_id", "leader"), ("value", "high"))]
    return game_leaders(box_scores).groupBy("game_id", "team_id").agg(*columns)


def scoreboard_leaders(team_games: DataFrame, box_scores: DataFrame, teams: DataFrame) -> DataFrame:
    """The scoreboard with each side's leaders of the game and its conference standing as of that day."""
    games = scoreboard(team_games, box_scores)
    leaders = leaders_wide(box_scores)
    standings = standings_by_date(team_games, teams).select(
        "season", "team_id", "as_of", F.col("W").alias("w"), F.col("L").alias("l"), F.col("CONF_RANK").alias("conf_rank"))
    sides = games.select("season", "game_date", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    days = latest_before(sides, "game_date", standings, "as_of", ["season", "team_id"])
    columns = games.columns
    for side in ("home", "away"):
        game, team = F.col("game_id"), F.col(f"{side}_team_id")
        found = leaders.select(F.col("game_id").alias("_g"), F.col("team_id").alias("_t"), *[F.col(c).alias(f"{side}_{c}") for c in leaders.columns[2:]])
        games = games.join(found, (pad_game_id(game) == F.col("_g")) & (team == F.col("_t")), "left").drop("_g", "_t")
        standing = days.select(F.col("season").alias("_s"), F.col("team_id").alias("_t"), F.col("game_date").alias("_d"),
                               *[F.col(c).alias(f"{side}_{c}") for c in ("w", "l", "conf_rank")])
        on_day = (F.col("season") == F.col("_s")) & (team == F.col("_t")) & (F.col("game_date") == F.col("_d"))
        games = games.join(standing, on_day, "left").drop("_s", "_t", "_d")
    shown = [f"{stat}_{c}" for stat in ("pts", "reb", "ast") for c in ("leader", "high")]
    return games.select(*columns, *[f"{side}_{c}" for side in ("home", "away") for c in shown],
                        *[f"{side}_{c}" for side in ("home", "away") for c in ("w", "l", "conf_rank")])


def head_to_head(team_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Season series per pair of teams that met: games, wins and points of each side."""
    g = scored_games(team_games, box_scores).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & F.col("home_pts").isNotNull() & F.col("away_pts").isNotNull()
    )
    home_is_a = F.col("home_team_id") < F.col("away_team_id")
    a_pts = F.when(home_is_a, F.col("home_pts")).otherwise(F.col("away_pts"))
    b_pts = F.when(home_is_a, F.col("away_pts")).otherwise(F.col("home_pts"))
    g = g.select("season", F.least("home_team_id", "away_team_id").alias("team_a"),
                 F.greatest("home_team_id", "away_team_id").alias("team_b"), a_pts.alias("a"), b_pts.alias("b"))
    return g.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("GAMES"), F.count_if(F.col("a") > F.col("b")).alias("A_WINS"),
        F.count_if(F.col("b") > F.col("a")).alias("B_WINS"), F.sum("a").alias("A_PTS"), F.sum("b").alias("B_PTS"),
    )


def strength_of_schedule(team_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Mean opponent win rate and net rating per team and season."""
    reg = _regular_schedule(team_games)
    games = schedule_home_away(reg).where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    rate = reg.groupBy("season", "team_id").agg(
        F.count_if(F.col("wl") == "W").alias("_w"), F.count_if(F.col("wl") == "L").alias("_l")
    ).select(F.col("season").alias("_rs"), F.col("team_id").alias("_rt"), ratio("_w", F.col("_w") + F.col("_l")).alias("_rate"))
    net = team_measure_families(box_scores).select(F.col("season").alias("_ns"), F.col("team_id").alias("_nt"),
                                                   F.col("NET_RATING").alias("_net"))
    sides = games.select("season", "game_id", F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opp")).unionByName(
        games.select("season", "game_id", F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opp")))
    j = sides.join(rate, (F.col("season") == F.col("_rs")) & (F.col("opp") == F.col("_rt")), "left")
    j = j.join(net, (F.col("season") == F.col("_ns")) & (F.col("opp") == F.col("_nt")), "left")
    return j.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("GP"), F.avg("_rate").alias("SOS_WIN_PCT"), F.avg("_net").alias("SOS_NET_RATING")
    )


def team_per_possession(box_scores: DataFrame) -> DataFrame:
    """Per (season, team), regular season: possessions, pace, per-100-possession rates and pace-adjusted scoring.

    League pace is 48 * possessions / (minutes / 5) over all teams of the
    season; the pace-adjusted points per game scale the team's points per
    game by league pace over team pace. The league figures come from a
    window over the season's team rows (bounded by the number of teams).
    """
    tg = regular_season(_team_games_all_lines(box_scores))
    cols = ["PTS", "REB", "AST", "FGA", "FTA", "OREB", "TOV"]
    s = tg.groupBy("season", "team_id").agg(F.count(F.lit(1)).alias("GP"), F.sum("MIN").alias("MIN"),
                                            *[F.sum(c).alias(c) for c in cols])
    s = s.withColumn("POSS", (F.col("FGA") + 0.44 * F.col("FTA") - F.col("OREB") + F.col("TOV")).cast("double"))
    s = s.withColumn("PACE", ratio(48 * F.col("POSS"), F.col("MIN") / 5))
    season = Window.partitionBy("season")
    s = s.withColumn("LEAGUE_PACE", ratio(48 * F.sum("POSS").over(season), F.sum("MIN").over(season) / 5))
    return s.select(
        "season", "team_id", "GP", "POSS", "PACE", "LEAGUE_PACE",
        *[ratio(100 * F.col(c), "POSS").alias(f"{c}_PER100") for c in ["PTS", "REB", "AST", "FGA"]],
        (ratio("PTS", "GP") * ratio("LEAGUE_PACE", "PACE")).alias("PTS_PER_GAME_PACE_ADJ"),
    )
