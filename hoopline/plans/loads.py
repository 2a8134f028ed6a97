"""Load jobs: land archived responses as season-partitioned tables, with a ledger.

The rule throughout is data first, ledger second: a unit is marked only
after its rows are written, so a crash between the two makes the next run
load the unit again, and ``drop_pending_rows`` makes that reload replace the
earlier rows instead of repeating them.

A warehouse folder holds ``tables/<name>`` (Parquet, partitioned by season),
``ledger`` (append-only marks), ``quarantine`` (failed games with reasons),
``decisions`` (what the streaming load did with each game),
``reports`` (what became of each season) and ``work`` (per-run materialised
plans).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopline.functions import sql_text as sql
from hoopline.functions.columns import pad_game_id
from hoopline.operators import envelopes as env
from hoopline.operators import ledger as L
from hoopline.operators import tables as TB
from hoopline.plans.landing import game_listing
from hoopline.session import run_folder
from hoopline.sources import sinks
from hoopline.sources.tables import load

BOX_ENDPOINT = "boxscoretraditionalv2"
PLAYS_ENDPOINT = "playbyplayv2"
SCHEDULE_ENDPOINT = "leaguegamefinder"
# Columns of stored responses that hold the sets of either endpoint.
SETS = {BOX_ENDPOINT: "box_set", PLAYS_ENDPOINT: "plays_set"}

# Header order of each endpoint's primary result set, as the service lists them.
HEADER_ORDER = {
    "leaguegamefinder": ["SEASON_ID", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME", "GAME_ID", "GAME_DATE", "MATCHUP", "WL"],
    "leaguedashteamstats": ["TEAM_ID", "TEAM_NAME", "GP", "W", "L", "W_PCT", "PTS"],
    "leaguedashplayerstats": ["PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "TEAM_ABBREVIATION", "AGE", "GP", "PTS"],
    "leaguedashptstats": [
        "PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "TEAM_ABBREVIATION", "GP", "W", "L", "MIN", "DIST_FEET", "DIST_MILES",
        "DIST_MILES_OFF", "DIST_MILES_DEF", "AVG_SPEED", "AVG_SPEED_OFF", "AVG_SPEED_DEF",
    ],
    "leaguedashlineups": ["GROUP_SET", "GROUP_ID", "GROUP_NAME", "TEAM_ID", "TEAM_ABBREVIATION", "GP", "MIN", "PLUS_MINUS"],
    "boxscoretraditionalv2": [
        "GAME_ID", "TEAM_ID", "TEAM_ABBREVIATION", "PLAYER_ID", "PLAYER_NAME", "START_POSITION", "COMMENT", "MIN",
        "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TO", "PF", "PTS",
        "PLUS_MINUS",
    ],
    "playbyplayv2": [
        "GAME_ID", "EVENTNUM", "EVENTMSGTYPE", "EVENTMSGACTIONTYPE", "PERIOD", "WCTIMESTRING", "PCTIMESTRING",
        "HOMEDESCRIPTION", "NEUTRALDESCRIPTION", "VISITORDESCRIPTION", "PLAYER1_ID", "PLAYER1_TEAM_ID", "PLAYER2_ID",
    ],
}
# Identifier columns stay text whatever their cells look like.
TEXT_COLUMNS = {"GAME_ID", "SEASON_ID", "GROUP_ID"}

# Season-level datasets: endpoint -> (ledger domain, output table).
SEASON_DATASETS = {
    "leaguegamefinder": ("schedule", "schedule"),
    "leaguedashteamstats": ("teams", "teams"),
    "leaguedashplayerstats": ("players", "players"),
    "leaguedashptstats": ("players", "player_tracking"),
    "leaguedashlineups": ("lineups", "lineups"),
}


DECISION_SCHEMA = "game_id string, season string, status string, reason string, box_key string, plays_key string, waiting boolean, at timestamp, batch_id bigint"


def latest_decisions(decisions: DataFrame) -> DataFrame:
    rest = [c for c in decisions.columns if c != "game_id"]
    return decisions.groupBy("game_id").agg(F.max_by(F.struct(*rest), "batch_id").alias("d")).select("game_id", "d.*")


@dataclass
class Warehouse:
    """Locations of one warehouse's tables, ledger and work folders."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    @property
    def ledger_path(self) -> str:
        return f"{self.root.rstrip('/')}/ledger"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def decisions_path(self) -> str:
        return f"{self.root.rstrip('/')}/decisions"

    @property
    def reports_path(self) -> str:
        return f"{self.root.rstrip('/')}/reports"

    def work(self, label: str) -> str:
        return f"{self.root.rstrip('/')}/work/{label}-{uuid.uuid4().hex[:8]}"

    def given_ledger(self, spark: SparkSession) -> DataFrame:
        """Marks of batch loads, and those the warehouse started with."""
        return sinks.read_table(spark, self.ledger_path, L.LEDGER_SCHEMA)

    def decisions(self, spark: SparkSession) -> DataFrame:
        """What the streaming load decided about games, batch by batch; the latest batch counts."""
        return sinks.read_table(spark, self.decisions_path, DECISION_SCHEMA)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """All marks, with those of the games that the streaming load holds as loaded."""
        loaded = latest_decisions(self.decisions(spark)).where(F.col("status") == "loaded")
        return self.given_ledger(spark).unionByName(
            loaded.select(F.lit("games").alias("domain"), F.col("game_id").alias("key"), F.col("at").alias("completed_at")))

    def append_marks(self, marks: DataFrame) -> None:
        marks.select("domain", "key", "completed_at").write.mode("append").parquet(self.ledger_path)


def now_utc() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def primary_schema(primary: DataFrame, endpoint: str) -> list[tuple[str, str]]:
    """Column (header, type) list for the primary sets, pooled over all given envelopes.

    Only one small row per header reaches the driver.
    """
    if "masks" in primary.schema["s"].dataType.fieldNames():
        headers = primary.select(F.posexplode(F.arrays_zip("s.header_names", "s.masks")).alias("pos", "h"))
        types = env.types_of_masks(headers.select("pos", F.col("h.header_names").alias("header"), F.col("h.masks").alias("mask")), ("header",))
    else:
        types = env.column_types(primary.select("endpoint", F.array(F.col("s")).alias("sets")), pool=("header",))
    found = {r["header"]: (r["spark_type"], r["first_pos"]) for r in types.collect() if r["header"] is not None}
    order = HEADER_ORDER.get(endpoint, [])
    known = [h for h in order if h in found]
    extra = sorted((h for h in found if h not in order), key=lambda h: found[h][1])
    return [(h, "string" if h in TEXT_COLUMNS else found[h][0]) for h in known + extra]


def canonical_group_id(c) -> F.Column:
    """Player IDs of a lineup identifier in ascending numeric order, wrapped by hyphens."""
    ids = F.array_sort(F.transform(F.filter(F.split(c, "-"), lambda x: F.length(x) > 0), lambda x: x.cast("bigint")))
    return F.concat(F.lit("-"), F.array_join(F.transform(ids, lambda x: x.cast("string")), "-"), F.lit("-"))


def _winners(envelopes: DataFrame, endpoint: str) -> DataFrame:
    narrow = envelopes.where(F.col("endpoint") == endpoint).select("envelope_id", "endpoint", "season", "fetched_at")
    return env.latest_per_unit(narrow, ["endpoint", "season"])


def winning_bodies(envelopes: DataFrame, winners: DataFrame, endpoint: str) -> DataFrame:
    """The winners' rows, one per envelope_id.

    The winners' names are stored first: the planner then knows how many
    there are, and picks them out where the endpoint's bodies are read as long
    as their list is small enough to broadcast.
    """
    names = sinks.stored(winners.select("envelope_id"), f"{run_folder(envelopes.sparkSession, 'winners')}/names")
    bodies = envelopes.where(F.col("endpoint") == endpoint).join(names, "envelope_id", "left_semi")
    return env.distinct_envelopes(bodies)


def _checked_bodies(envelopes: DataFrame, winners: DataFrame, endpoint: str) -> DataFrame:
    return env.with_validation(env.parse_envelopes(winning_bodies(envelopes, winners, endpoint)))


REPORT_SCHEMA = "endpoint string, season string, status string, rows_written bigint, fault string, table_name string"


def load_season_dataset(spark: SparkSession, envelopes: DataFrame, wh: Warehouse, endpoint: str) -> DataFrame:
    """Land one season-level endpoint; returns and stores a report row per (endpoint, season).

    Report columns: endpoint, season, status ('skipped', 'rejected',
    'written'), rows_written, fault, table_name.
    """
    domain, table = SEASON_DATASETS[endpoint]
    winners = _winners(envelopes, endpoint).withColumn("key", F.concat(F.col("endpoint"), F.lit(":"), F.col("season")))
    done = L.domain_keys(wh.ledger(spark), domain)
    units = winners.join(done, F.col("key") == F.col("_key"), "left").withColumn("skipped", F.col("_key").isNotNull())
    to_load = units.where(~F.col("skipped"))
    # One winning response per season: a bounded set, kept while the report,
    # the column types and the rows are taken from it.
    checked = _checked_bodies(envelopes, to_load, endpoint).persist()
    summary = checked.select(
        "envelope_id", "valid", "fault", F.size(F.try_element_at("sets", F.lit(1)).getField("rows")).alias("n"))
    # One row per season of this endpoint: a bounded report, safe to collect.
    report = units.join(summary, "envelope_id", "left").select("endpoint", "season", "skipped", "valid", "fault", "n").collect()
    written = sorted(r["season"] for r in report if not r["skipped"] and r["valid"])
    if written:
        prim = env.primary_sets(checked.where("valid"))
        columns = primary_schema(prim, endpoint)
        rows = env.bind_rows(prim, columns, ["season"]).drop("row_pos")
        if endpoint == "leaguedashlineups" and "GROUP_ID" in rows.columns:
            rows = rows.withColumn("GROUP_ID", canonical_group_id(F.col("GROUP_ID")))
        merge_into_table(spark, wh, table, rows)
        marks = spark.createDataFrame([(s,) for s in written], "season string").select(
            F.concat(F.lit(endpoint + ":"), F.col("season")).alias("key"))
        wh.append_marks(L.marks(marks, "key", domain, now_utc()))
    checked.unpersist()
    out = []
    for r in report:
        status = "skipped" if r["skipped"] else ("written" if r["valid"] else "rejected")
        out.append((endpoint, r["season"], status, int(r["n"]) if status == "written" else None, r["fault"] if status == "rejected" else None, table))
    result = spark.createDataFrame(out, REPORT_SCHEMA)
    result.write.mode("append").parquet(wh.reports_path)
    return result


def _written_rows(spark: SparkSession, wh: Warehouse, endpoint: str, report: DataFrame) -> DataFrame:
    """Rows of the seasons that ``report`` calls written; without any row, the endpoint's columns as text."""
    seasons = [r["season"] for r in report.where(F.col("status") == "written").select("season").collect()]
    path = wh.table(SEASON_DATASETS[endpoint][1])
    if not seasons or not sinks.exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ["season", *HEADER_ORDER[endpoint]]))
    df = stored_table(spark, path)
    cols = ["season"] + [c for c in df.columns if c != "season"]
    return df.where(F.col("season").isin(seasons)).select(*cols)


def _fresh_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    """A new warehouse under the shared checkpoint folder, starting from the stored ledger."""
    wh = Warehouse(run_folder(spark, label))
    load(spark, root, "ledger").write.mode("overwrite").parquet(wh.ledger_path)
    return wh


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "envelopes")


def ingest_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Land schedule rows of every season not yet marked; returns the rows written."""
    wh = _fresh_warehouse(spark, root, "schedule")
    report = load_season_dataset(spark, _envelopes(spark, root), wh, "leaguegamefinder")
    return _written_rows(spark, wh, "leaguegamefinder", report)


def ingest_teams(spark: SparkSession, root: str) -> DataFrame:
    wh = _fresh_warehouse(spark, root, "teams")
    report = load_season_dataset(spark, _envelopes(spark, root), wh, "leaguedashteamstats")
    return _written_rows(spark, wh, "leaguedashteamstats", report)


def ingest_lineups(spark: SparkSession, root: str) -> DataFrame:
    wh = _fresh_warehouse(spark, root, "lineups")
    report = load_season_dataset(spark, _envelopes(spark, root), wh, "leaguedashlineups")
    return _written_rows(spark, wh, "leaguedashlineups", report)


def ingest_players(spark: SparkSession, root: str) -> DataFrame:
    """Players and tracking units, each (endpoint, season) marked on its own."""
    wh = _fresh_warehouse(spark, root, "players")
    envs = _envelopes(spark, root)
    a = load_season_dataset(spark, envs, wh, "leaguedashplayerstats")
    b = load_season_dataset(spark, envs, wh, "leaguedashptstats")
    return a.unionByName(b).select("endpoint", "season", "status", "rows_written")


# ---------------------------------------------------------------- games


GAME_STATUS_SCHEMA = "season string, game_id string, status string, reason string, box_rows bigint, play_rows bigint"


def game_winners(envelopes: DataFrame, endpoint: str) -> DataFrame:
    """Latest fetch per padded game ID of a per-game endpoint."""
    narrow = envelopes.where(F.col("endpoint") == endpoint).select(
        "envelope_id", "endpoint", pad_game_id("game_id").alias("game_id"), "fetched_at")
    return env.latest_per_unit(narrow, ["endpoint", "game_id"])


def listed_games(envelopes: DataFrame) -> DataFrame:
    """Padded game IDs named by each season's winning schedule response, with its season."""
    winners = _winners(envelopes, SCHEDULE_ENDPOINT)
    sched = winning_bodies(envelopes, winners, SCHEDULE_ENDPOINT)
    ids = game_listing(env.parse_envelopes(sched))
    return ids.select("season", pad_game_id("game_id").alias("game_id")).groupBy("game_id").agg(F.min("season").alias("season"))


def game_responses(envelopes: DataFrame) -> DataFrame:
    """Per-game responses, parsed and checked where they are read; repeated rows stay.

    ``n`` counts the rows of the first result set and ``row_key`` names the row.
    ``box_set`` or ``plays_set`` holds that set, its cells as text, if the response
    is valid: a reader of one endpoint's sets reads nothing of the other's.
    """
    checked = env.with_validation(env.parse_envelopes(envelopes.where(F.col("endpoint").isin(BOX_ENDPOINT, PLAYS_ENDPOINT))))
    first = F.try_element_at("sets", F.lit(1))
    held = lambda endpoint: F.when(F.col("valid") & (F.col("endpoint") == endpoint), env.first_set_as_text())
    return checked.select(
        "endpoint", F.col("season").alias("fetched_season"), pad_game_id("game_id").alias("game_id"), "envelope_id", "fetched_at",
        "valid", F.size(first.getField("rows")).cast("bigint").alias("n"), *[held(e).alias(c) for e, c in SETS.items()],
        F.expr("uuid()").alias("row_key"),
    )


def game_halves(responses: DataFrame) -> DataFrame:
    """Per padded game ID the response of either endpoint that counts: the latest fetch, ties to the
    greatest envelope_id. Only narrow columns are read, and repeated rows change nothing."""
    fetch = F.struct("fetched_at", "envelope_id", "row_key", "valid", "n")
    half = lambda endpoint: F.max(F.when(F.col("endpoint") == endpoint, fetch))
    return responses.where("game_id is not null").groupBy("game_id").agg(
        half(BOX_ENDPOINT).alias("box"), half(PLAYS_ENDPOINT).alias("plays"), F.min("fetched_season").alias("fetched_season"))


def _game_reason():
    return (
        F.when(F.col("box").isNull(), "box_missing")
        .when(~F.col("box.valid"), "box_invalid")
        .when(F.col("plays").isNull(), "plays_missing")
        .when(~F.col("plays.valid"), "plays_invalid")
    )


def game_plan(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """Status of every pending game, with the names of the two responses that a loaded game takes."""
    plan = pending.join(game_halves(responses), "game_id", "left").withColumn("reason", _game_reason())
    good = F.col("reason").isNull()
    return plan.select(
        "season", "game_id", F.when(good, "loaded").otherwise("failed").alias("status"), "reason",
        F.when(good, F.col("box.n")).alias("box_rows"), F.when(good, F.col("plays.n")).alias("play_rows"),
        F.when(good, F.col("box.row_key")).alias("box_key"), F.when(good, F.col("plays.row_key")).alias("plays_key"),
        (F.col("box").isNull() | F.col("plays").isNull()).alias("waiting"),
    )


def plan_games_load(spark: SparkSession, envelopes: DataFrame, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The plan for every pending game and the parsed responses it takes, both stored in the work folder.

    Storing them cuts their lineage: data writes and marks see a fixed set of
    games even though the ledger changes underneath, and no body is parsed
    twice. Which fetches count is decided on narrow columns beforehand.
    """
    pending = sinks.stored(L.pending_padded(listed_games(envelopes), "game_id", wh.ledger(spark), "games"), wh.work("pending"))
    per_game = envelopes.where(F.col("endpoint").isin(BOX_ENDPOINT, PLAYS_ENDPOINT))
    fetches = per_game.select("envelope_id", "endpoint", pad_game_id("game_id").alias("game_id"), "fetched_at")
    latest = env.latest_per_unit(fetches.join(pending, "game_id", "left_semi"), ["endpoint", "game_id"])
    names = sinks.stored(latest.select("envelope_id"), wh.work("fetches"))
    bodies = env.spread(per_game.join(names, "envelope_id", "left_semi"), scan=per_game)
    responses = sinks.stored(game_responses(bodies), wh.work("responses"))
    return sinks.stored(game_plan(pending, responses), wh.work("games-plan")), responses


def _game_rows(plan: DataFrame, responses: DataFrame, key: str, endpoint: str) -> DataFrame:
    """Rows of the loaded games' first result sets, taken from the responses that ``key`` names."""
    taken = plan.where(F.col("status") == "loaded").select("season", F.col(key).alias("row_key"))
    sets = responses.where(F.col("endpoint") == endpoint).select("row_key", F.col(SETS[endpoint]).alias("s"))
    prim = sets.join(taken, "row_key")
    columns = primary_schema(prim, endpoint)
    rows = env.bind_rows(prim, columns, ["season"]).drop("row_pos")
    if "GAME_ID" in rows.columns:
        rows = rows.withColumn("GAME_ID", pad_game_id("GAME_ID"))
    return rows


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """A season-partitioned table with the columns it was stored with; seasons stay text."""
    schema = spark.read.parquet(path).schema
    schema["season"].dataType = T.StringType()
    return sinks.read_table(spark, path, schema)


def common_types(stored: DataFrame, new: DataFrame) -> dict[str, str]:
    """One type per column of either table, the stored columns first.

    Where the types differ, a column without any value takes the other side's
    type, whole and fractional numbers give 'double', and other mixes text.
    """
    old_types, new_types = dict(stored.dtypes), dict(new.dtypes)
    differ = [c for c in old_types if c in new_types and old_types[c] != new_types[c]]
    types = new_types | old_types
    if differ:
        filled = [df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in differ]).first() for df in (stored, new)]
        for c in differ:
            pair = {old_types[c], new_types[c]}
            if not filled[0][c] or not filled[1][c]:
                types[c] = old_types[c] if filled[0][c] else new_types[c]
            else:
                types[c] = "double" if pair == {"bigint", "double"} else "string"
    return {c: types[c] for c in [*old_types, *[c for c in new_types if c not in old_types]]}


def merge_into_table(spark: SparkSession, wh: Warehouse, table: str, new_rows: DataFrame, reloaded: DataFrame | None = None,
                     brought: list[str] | None = None) -> None:
    """Add rows to ``table``, replacing those of ``reloaded`` games or, without it, whole seasons.

    Rows of new games are appended. Only seasons that hold rows of reloaded
    games are rewritten, unless the load brings a new column or type: then all
    are, so that all files keep one schema. Merged seasons are staged in the
    work folder first, since a path cannot be overwritten while it is being
    read. A load that is repeated after a stop replaces what it had appended.
    ``brought`` names the seasons of ``new_rows``, for callers that know them without making the rows.
    """
    path = wh.table(table)
    if brought is None:
        brought = [r["season"] for r in new_rows.select("season").distinct().collect()]
    if not sinks.exists(spark, path):
        if brought:
            sinks.write_table(new_rows, path)
        return
    stored = stored_table(spark, path)
    types = common_types(stored, new_rows)
    if types != dict(stored.dtypes):
        rewritten = {*brought, *[r["season"] for r in stored.select("season").distinct().collect()]}
    elif reloaded is None:
        rewritten = set(brought)
    else:
        held = stored.join(reloaded, stored["GAME_ID"] == reloaded["game_id"], "left_semi")
        rewritten = {r["season"] for r in held.select("season").distinct().collect()}
    new_rows = _with_types(new_rows, types)
    if set(brought) - rewritten:
        new_rows.where(~F.col("season").isin(*rewritten)).write.mode("append").partitionBy("season").parquet(path)
    if not rewritten:
        return
    touched = F.col("season").isin(*rewritten)
    kept = stored.where(touched)
    kept = kept.where(~F.col("season").isin(*brought)) if reloaded is None else TB.drop_pending_rows(kept, reloaded, "game_id")
    merged = sinks.stored(_with_types(kept, types).unionByName(new_rows.where(touched)), wh.work(f"stage-{table}"))
    left = {r["season"] for r in merged.select("season").distinct().collect()}
    sinks.write_table(merged, path)
    for season in rewritten - left:  # a season without rows is not part of the write above
        merged.limit(0).drop("season").write.mode("overwrite").parquet(f"{path}/season={season}")


def _with_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """The columns of ``types``, cast to them; those that ``df`` lacks are null."""
    return df.select(*[(F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])


def write_games(spark: SparkSession, wh: Warehouse, plan: DataFrame, responses: DataFrame, replaced: DataFrame) -> None:
    """Write games and play_by_play rows of the loaded games of ``plan`` in place of those of ``replaced``."""
    filled = plan.where(F.col("status") == "loaded").groupBy("season").agg(F.sum("box_rows").alias("box"), F.sum("play_rows").alias("plays")).collect()
    for table, half, endpoint in (("games", "box", BOX_ENDPOINT), ("play_by_play", "plays", PLAYS_ENDPOINT)):
        seasons = [r["season"] for r in filled if r[half]]
        merge_into_table(spark, wh, table, _game_rows(plan, responses, f"{half}_key", endpoint), replaced, seasons)


def run_games_load(spark: SparkSession, envelopes: DataFrame, wh: Warehouse, seasons: list[str] | None = None,
                   mark: bool = True) -> DataFrame:
    """Plan, write and mark one games load; returns the plan's status rows.

    Failed games go to quarantine. ``seasons`` restricts the load to some
    seasons; ``mark=False`` stops after the writes, as a crash before the
    ledger update would.
    """
    plan, responses = plan_games_load(spark, envelopes, wh)
    if seasons is not None:
        plan = plan.where(F.col("season").isin(seasons))
    loaded = plan.where(F.col("status") == "loaded")
    write_games(spark, wh, plan, responses, loaded.select("game_id"))
    failed = plan.where(F.col("status") == "failed").select("season", "game_id", "reason", F.lit(now_utc()).alias("at"))
    failed.write.mode("append").parquet(wh.quarantine_path)
    if mark:
        wh.append_marks(L.marks(loaded, "game_id", "games", now_utc()))
    return plan.select("season", "game_id", "status", "reason", "box_rows", "play_rows")


def ingest_games(spark: SparkSession, root: str) -> DataFrame:
    """Load every pending game; one status row per pending game."""
    wh = _fresh_warehouse(spark, root, "games")
    return run_games_load(spark, _envelopes(spark, root), wh)


def resume_games_load(spark: SparkSession, root: str) -> DataFrame:
    """Interrupt a games load after writing part of it (before its marks), restart, return the games table."""
    wh = _fresh_warehouse(spark, root, "resume")
    envs = _envelopes(spark, root)
    seasons = sorted(r["season"] for r in listed_games(envs).select("season").distinct().collect())
    run_games_load(spark, envs, wh, seasons=seasons[: max(1, len(seasons) // 2)], mark=False)
    run_games_load(spark, envs, wh)
    games = spark.read.parquet(wh.table("games"))
    return games.select("season", *[c for c in games.columns if c != "season"])


def isolate_failures(spark: SparkSession, root: str) -> DataFrame:
    """Good and quarantined games among all per-game responses; quarantine goes to a side table."""
    # A response that names no game belongs to none, so it can neither pass nor be quarantined.
    halves = game_halves(game_responses(env.spread(_envelopes(spark, root)))).withColumn("reason", _game_reason())
    out = halves.select("game_id", F.col("fetched_season").alias("season"), F.col("reason").isNull().alias("good"), "reason")
    folder = run_folder(spark, "quarantine")
    out.write.mode("overwrite").parquet(f"{folder}/games")
    result = spark.read.parquet(f"{folder}/games")
    result.where(~F.col("good")).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return result


def ingest_all(spark: SparkSession, root: str) -> DataFrame:
    """Schedule, games, teams, players and lineups in order over one archive; rows written per table and season."""
    wh = _fresh_warehouse(spark, root, "all")
    envs = _envelopes(spark, root)
    reports = [load_season_dataset(spark, envs, wh, "leaguegamefinder")]
    plan = run_games_load(spark, envs, wh)
    games = plan.where(F.col("status") == "loaded").groupBy("season").agg(
        F.sum("box_rows").alias("games"), F.sum("play_rows").alias("play_by_play"))
    for endpoint in ["leaguedashteamstats", "leaguedashplayerstats", "leaguedashptstats", "leaguedashlineups"]:
        reports.append(load_season_dataset(spark, envs, wh, endpoint))
    season_rows = reports[0]
    for r in reports[1:]:
        season_rows = season_rows.unionByName(r)
    season_rows = season_rows.where(F.col("status") == "written").select("table_name", "season", "rows_written")
    game_rows = games.select(
        F.explode(F.array(
            F.struct(F.lit("games").alias("table_name"), F.col("season"), F.col("games").alias("rows_written")),
            F.struct(F.lit("play_by_play").alias("table_name"), F.col("season"), F.col("play_by_play").alias("rows_written")),
        )).alias("r")).select("r.*")
    out = season_rows.unionByName(game_rows).where(F.col("rows_written") > 0)
    return out.groupBy("table_name", "season").agg(F.sum("rows_written").cast("bigint").alias("rows_written"))


# ---------------------------------------------------------------- derived


def archive_points_per_game(spark: SparkSession, root: str) -> DataFrame:
    """Points per game by player and season from the latest valid box-score response of each game.

    The path from raw responses to a statistic: winners per padded game,
    validation, primary set, cells bound by header name, then a grouped sum.
    A game whose latest box-score response is invalid contributes nothing.
    """
    envs = _envelopes(spark, root)
    winners = game_winners(envs, BOX_ENDPOINT)
    checked = _checked_bodies(envs, winners, BOX_ENDPOINT).where("valid")
    rows = env.bind_rows(env.primary_sets(checked), [("PLAYER_ID", "bigint"), ("MIN", "string"), ("PTS", "bigint")],
                         ["season"])
    agg = rows.where(F.col("MIN").isNotNull()).groupBy("season", F.col("PLAYER_ID").alias("player_id")).agg(
        F.count(F.lit(1)).alias("GP"), F.sum("PTS").alias("PTS"))
    return agg.withColumn("PTS_PER_GAME", F.try_divide(F.col("PTS").cast("double"), F.col("GP").cast("double")))



def lineup_members(spark: SparkSession, root: str) -> DataFrame:
    """Players of every lineup in each season's winning lineup response, with names and positions."""
    envs = _envelopes(spark, root)
    winners = _winners(envs, "leaguedashlineups")
    checked = _checked_bodies(envs, winners, "leaguedashlineups").where("valid")
    prim = env.primary_sets(checked)
    rows = env.bind_rows(prim, [("GROUP_ID", "string"), ("TEAM_ID", "bigint")], ["season"])
    ids = F.array_sort(F.transform(F.filter(F.split("GROUP_ID", "-"), lambda x: F.length(x) > 0), lambda x: x.cast("bigint")))
    members = rows.select(
        "season", F.col("TEAM_ID").alias("team_id"), canonical_group_id(F.col("GROUP_ID")).alias("group_id"),
        F.explode(ids).alias("player_id")).distinct()
    players = load(spark, root, "players").select(F.col("player_id").alias("_p"), "player_name", "position")
    return members.join(players, F.col("player_id") == F.col("_p"), "left").drop("_p")


AUDIT_KEYS = {
    "team_games": ["game_id", "team_id"],
    "box_scores": ["game_id", "player_id"],
    "plays": ["game_id", "eventnum"],
    "tracking_lines": ["game_id", "player_id"],
}


def audit_table(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One acceptance row for a table: counts of rows, null keys, distinct keys, repeats, duplicates.

    Two grouped aggregations (whole rows, then keys) and a final global one;
    nulls compare equal when grouping, as the duplicate count requires.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    by_key = by_row.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows_in_key"))
    by_key = by_key.withColumn("_null", null_key)
    j = by_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(~F.col("_null")).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum("_rows_in_key"), F.lit(0)).cast("bigint").alias("_distinct_rows"),
    )
    return j.select(
        F.lit(name).alias("table_name"), "rows", "null_key_rows", "distinct_keys",
        (F.col("rows") - F.col("null_key_rows") - F.col("distinct_keys")).alias("repeated_key_rows"),
        (F.col("rows") - F.col("_distinct_rows")).alias("duplicate_rows"),
    ).withColumn("passed", (F.col("rows") > 0) & (F.col("null_key_rows") == 0) & (F.col("repeated_key_rows") == 0))


def key_differences(a: DataFrame, b: DataFrame, keys: list[str], a_name: str, b_name: str) -> DataFrame:
    """Distinct keys found in only one of two tables, with the table that lacks them.

    Used to compare two loads of a table, or two tables that should cover the
    same units; both sides are reduced to distinct keys before the set
    differences, so the work is one aggregation per side.
    """
    ka, kb = a.select(*keys).distinct(), b.select(*keys).distinct()
    return ka.exceptAll(kb).withColumn("missing_from", F.lit(b_name)).unionByName(
        kb.exceptAll(ka).withColumn("missing_from", F.lit(a_name)))


def schedule_box_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Team games listed in the schedule without box lines, and box lines without a schedule row."""
    sched = load(spark, root, "team_games").select(pad_game_id("game_id").alias("game_id"), "team_id")
    box = load(spark, root, "box_scores").select(pad_game_id("game_id").alias("game_id"), "team_id")
    return key_differences(sched, box, ["game_id", "team_id"], "team_games", "box_scores")


def audit_tables(spark: SparkSession, root: str) -> DataFrame:
    parts = [audit_table(load(spark, root, name), name, keys) for name, keys in AUDIT_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# ------------------------------------------------------------ restated in SQL (DuckDB)


def _audit_sql(table: str, keys: list[str]) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {null_key}) AS null_key_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {table} WHERE NOT ({null_key}))) AS distinct_keys,
  count(*) - count(*) FILTER (WHERE {null_key})
    - (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {table} WHERE NOT ({null_key}))) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
FROM {table}"""


AUDIT_TABLES_SQL = "SELECT *, rows > 0 AND null_key_rows = 0 AND repeated_key_rows = 0 AS passed FROM (\n" + \
    "\nUNION ALL\n".join(_audit_sql(t, k) for t, k in AUDIT_KEYS.items()) + "\n)"

SCHEDULE_BOX_GAPS_SQL = f"""
WITH s AS (SELECT DISTINCT {sql.pad("game_id")} AS game_id, team_id FROM team_games),
b AS (SELECT DISTINCT {sql.pad("game_id")} AS game_id, team_id FROM box_scores)
SELECT game_id, team_id, 'box_scores' AS missing_from FROM (SELECT * FROM s EXCEPT SELECT * FROM b)
UNION ALL
SELECT game_id, team_id, 'team_games' FROM (SELECT * FROM b EXCEPT SELECT * FROM s)
"""
