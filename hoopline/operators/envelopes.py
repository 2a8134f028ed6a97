"""Archived API responses: parsing, result-set extraction, validation, binding.

A response body is ``{resource, parameters, resultSets: [{name, headers,
rowSet}]}``. Bodies are parsed once into Spark's VARIANT type; every check
runs as higher-order functions inside the row, so validating an archive is a
narrow, shuffle-free stage whatever its size. Only result-set summaries,
exploded rows or tiny schema aggregates leave it.

Cell kinds (``kinds``): 0 null, 1 integer, 2 other number, 3 boolean,
4 string, 5 object or array. They are derived once from
``schema_of_variant`` and shared by validation, nested-cell search and type
inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopline.functions.json_text import STRICT, is_one_json_value, one_json_value
from hoopline.functions.names import snake_case

# Per-request columns carried next to the parsed body.
REQUEST_COLUMNS = ["envelope_id", "endpoint", "season", "game_id", "params", "fetched_at"]

KIND_NULL, KIND_INT, KIND_NUMBER, KIND_BOOL, KIND_STRING, KIND_NESTED = range(6)

# Bytes from which a body may be more than one VARIANT holds (128 MiB in its binary form).
LARGE_BODY = 16 * 1024 * 1024

# Cell kind from the cell's schema text, computed once per cell; the most frequent kinds stand first.
_KIND_OF_SCHEMA = """
CASE
  WHEN {t} = 'STRING' THEN 4
  WHEN {t} = 'BIGINT' THEN 1
  WHEN {t} IS NULL OR {t} = 'VOID' THEN 0
  WHEN {t} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') THEN 1
  WHEN {t} IN ('DOUBLE', 'FLOAT') OR {t} LIKE 'DECIMAL%' THEN 2
  WHEN {t} = 'BOOLEAN' THEN 3
  WHEN {t} LIKE 'OBJECT%' OR {t} LIKE 'ARRAY%' THEN 5
  ELSE 4
END"""


def _kinds_of_rows(rows: str) -> str:
    """SQL: per row, per cell, the kind code (tinyint)."""
    kind = _KIND_OF_SCHEMA.format(t="t")
    return f"transform({rows}, r -> transform(transform(r, c -> schema_of_variant(c)), t -> CAST({kind} AS TINYINT)))"


def fence(df: DataFrame, names: list[str]) -> DataFrame:
    """Re-emit computed columns through a one-row generator.

    A later filter on these columns then stays above the generator instead
    of being rewritten, with every alias inlined, beneath the projection
    that computes them: the parse and the checks run once per row.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(n) for n in names]))))


def _in_parts(body: str) -> str:
    """SQL: a body's members, and its result sets read as a list and as a single object.

    Every row is a VARIANT of its own, so the size of the whole does not matter. ``_unread`` is set
    where the body has another shape.
    """
    one = "struct<name variant, headers variant, rowSet array<variant>>"
    read = lambda sets: f"from_json({body}, 'resource variant, resultSets {sets}, resultSet {sets}, _unread string', {STRICT})"
    return f"named_struct('members', json_object_keys({body}), 'list', {read(f'array<{one}>')}, 'object', {read(one)})"


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse bodies and lay out their result sets; one output row per input row.

    Adds ``parsed``, ``is_object``, ``resource``, ``source`` (the container
    member used), ``container_kind`` and ``sets``: an array of structs with
    ``set_pos``, the raw ``name``, ``headers`` (variants), ``header_names``
    and ``rows`` (each row an array of variants, null when not an array).
    The body text itself is dropped. ``with_kinds`` adds the cell kinds.

    A body too large for one VARIANT has no ``doc`` and is read in parts; if its
    container is neither a list of objects nor one object of the usual members,
    ``container_kind`` is 'unread'.
    """
    doc = envelopes.withColumn("doc", one_json_value(envelopes.sparkSession, "body"))
    large = f"doc IS NULL AND octet_length(body) > {LARGE_BODY} AND {is_one_json_value('body')}"
    doc = doc.withColumn("parts", F.expr(f"CASE WHEN {large} THEN {_in_parts('body')} END"))
    doc = doc.withColumn("parsed", F.col("doc").isNotNull() | F.col("parts").isNotNull()).withColumn(
        "is_object",
        F.when(F.col("parsed"), F.col("body").rlike(r"^[ \t\n\r]*\{")),
    )
    doc = doc.withColumn(
        "resource",
        F.expr(
            "CASE WHEN schema_of_variant(variant_get(doc, '$.resource')) = 'STRING' "
            "THEN variant_get(doc, '$.resource', 'string') "
            "WHEN schema_of_variant(parts.list.resource) = 'STRING' "
            "THEN variant_get(parts.list.resource, '$', 'string') END"
        ),
    ).withColumn(
        "source",
        F.expr(
            "CASE WHEN NOT is_object THEN NULL "
            "WHEN variant_get(doc, '$.resultSets') IS NOT NULL OR array_contains(parts.members, 'resultSets') THEN 'resultSets' "
            "WHEN variant_get(doc, '$.resultSet') IS NOT NULL OR array_contains(parts.members, 'resultSet') THEN 'resultSet' END"
        ),
    )
    doc = doc.withColumn(
        "container",
        F.expr(
            "CASE source WHEN 'resultSets' THEN variant_get(doc, '$.resultSets') "
            "WHEN 'resultSet' THEN variant_get(doc, '$.resultSet') END"
        ),
    ).drop("body")
    doc = doc.withColumn("container_list", F.expr("try_variant_get(container, '$', 'array<variant>')"))
    member = "IF(source = 'resultSets', parts.{0}.resultSets, parts.{0}.resultSet)"
    doc = doc.withColumn("part_list", F.expr(f"IF(parts.list._unread IS NULL, {member.format('list')}, NULL)"))
    doc = doc.withColumn("part_object", F.expr(f"IF(parts.object._unread IS NULL, {member.format('object')}, NULL)"))
    doc = doc.withColumn(
        "container_kind",
        F.expr(
            "CASE WHEN source IS NULL THEN NULL "
            "WHEN container_list IS NOT NULL OR part_list IS NOT NULL THEN 'list' "
            "WHEN try_variant_get(container, '$', 'map<string,variant>') IS NOT NULL OR part_object IS NOT NULL THEN 'object' "
            "WHEN parts.list._unread IS NOT NULL THEN 'unread' "
            "ELSE 'other' END"
        ),
    )
    doc = doc.withColumn(
        "entries",
        F.expr(
            "CASE container_kind "
            "WHEN 'list' THEN filter(container_list, "
            "  e -> try_variant_get(e, '$', 'map<string,variant>') IS NOT NULL) "
            "WHEN 'object' THEN array(container) "
            "ELSE CAST(array() AS array<variant>) END"
        ),
    ).drop("container", "container_list")
    sets = F.expr(
        """CASE WHEN parts IS NULL THEN transform(entries, (s, i) -> named_struct(
             'set_pos', CAST(i AS BIGINT),
             'name', variant_get(s, '$.name'),
             'headers', try_variant_get(s, '$.headers', 'array<variant>'),
             'rows', transform(try_variant_get(s, '$.rowSet', 'array<variant>'),
                               r -> try_variant_get(r, '$', 'array<variant>'))))
           ELSE transform(filter(coalesce(part_list, array(part_object)), s -> s IS NOT NULL), (s, i) -> named_struct(
             'set_pos', CAST(i AS BIGINT),
             'name', s.name,
             'headers', try_variant_get(s.headers, '$', 'array<variant>'),
             'rows', transform(s.rowSet, r -> try_variant_get(r, '$', 'array<variant>')))) END"""
    )
    doc = doc.withColumn("sets", sets).drop("entries", "parts", "part_list", "part_object")
    # Header names are only meaningful when every header is a string.
    doc = doc.withColumn(
        "sets",
        F.expr(
            f"""transform(sets, s -> named_struct(
                 'set_pos', s.set_pos,
                 'name', s.name,
                 'name_text', CASE WHEN schema_of_variant(s.name) = 'STRING'
                                   THEN variant_get(s.name, '$', 'string') END,
                 'headers', s.headers,
                 'header_names', transform(s.headers, h -> CASE WHEN schema_of_variant(h) = 'STRING'
                                                            THEN variant_get(h, '$', 'string') END),
                 'rows', s.rows))"""
        ),
    )
    return fence(doc, ["doc", "parsed", "is_object", "resource", "source", "container_kind", "sets"])


def with_kinds(parsed: DataFrame) -> DataFrame:
    """Add ``kinds`` to every set: the kind code of each cell, one schema lookup per cell."""
    if "kinds" in parsed.select("sets").schema["sets"].dataType.elementType.fieldNames():
        return parsed
    return parsed.withColumn(
        "sets",
        F.expr(
            f"""transform(sets, s -> named_struct('set_pos', s.set_pos, 'name', s.name, 'name_text', s.name_text,
                 'headers', s.headers, 'header_names', s.header_names, 'rows', s.rows,
                 'kinds', {_kinds_of_rows('s.rows')}))"""
        ),
    )


def _set_fault() -> str:
    """SQL for the first fault of one set ``s`` (null when it is well formed)."""
    return """CASE
      WHEN s.name_text IS NULL OR length(s.name_text) = 0 THEN 'bad_name'
      WHEN s.headers IS NULL THEN 'bad_headers'
      WHEN s.rows IS NULL THEN 'bad_row_set'
      WHEN exists(s.header_names, h -> h IS NULL) THEN 'non_string_header'
      WHEN exists(s.rows, r -> r IS NULL OR size(r) != size(s.headers)) THEN 'bad_row'
      WHEN exists(s.kinds, k -> array_contains(k, CAST(5 AS TINYINT))) THEN 'nested_cell'
    END"""


def with_validation(parsed: DataFrame) -> DataFrame:
    """Add ``valid``, ``fault``, ``fault_set`` and ``fault_row`` to parsed envelopes.

    Checks in order: invalid_json, not_object, too_large (valid, but above the size of
    one VARIANT and of unusual shape), bad_container, no_result_sets, then set by set:
    bad_name, bad_headers, bad_row_set, non_string_header, bad_row (with the first bad
    row's index), nested_cell.
    """
    df = with_kinds(parsed).withColumn(
        "set_faults",
        F.expr(f"transform(sets, s -> {_set_fault()})"),
    )
    df = df.withColumn(
        "first_bad_set",
        F.expr("array_position(transform(set_faults, f -> f IS NOT NULL), true)"),
    )
    envelope_fault = F.expr(
        """CASE
          WHEN NOT parsed THEN 'invalid_json'
          WHEN NOT is_object THEN 'not_object'
          WHEN container_kind = 'unread' THEN 'too_large'
          WHEN source IS NULL OR container_kind = 'other' THEN 'bad_container'
          WHEN size(sets) = 0 THEN 'no_result_sets'
          WHEN first_bad_set > 0 THEN element_at(set_faults, CAST(first_bad_set AS INT))
        END"""
    )
    df = df.withColumn("fault", envelope_fault)
    df = df.withColumn(
        "fault_set",
        F.when(F.col("fault").isNotNull() & (F.col("first_bad_set") > 0), F.col("first_bad_set") - 1).cast("bigint"),
    )
    df = df.withColumn(
        "fault_row",
        F.when(
            F.col("fault") == "bad_row",
            F.expr(
                "array_position(transform(element_at(sets, CAST(first_bad_set AS INT)).rows, "
                "r -> r IS NULL OR size(r) != size(element_at(sets, CAST(first_bad_set AS INT)).headers)), true) - 1"
            ),
        ).cast("bigint"),
    )
    df = df.withColumn("valid", F.col("fault").isNull()).drop("set_faults", "first_bad_set")
    return fence(df, ["sets", "fault", "fault_set", "fault_row", "valid"])


def spread_count(df: DataFrame) -> int:
    """Partitions for CPU-heavy body work: the session's shuffle partitions or its cores, whichever is more."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Round-robin into more partitions only when the scan (``df`` itself, if not given) yields too few for the cores."""
    n = spread_count(df)
    return df if (scan or df).rdd.getNumPartitions() >= n else df.repartition(n)


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per envelope_id; rows sharing an envelope_id are exact copies.

    This shuffles bodies, so it is meant for the few responses that were
    chosen, never for an archive. The partition count is explicit, which
    adaptive execution keeps, so that parsing runs in parallel.
    """
    return envelopes.repartition(spread_count(envelopes), "envelope_id").dropDuplicates(["envelope_id"])


# ---------------------------------------------------------------- read side


def read_summary(parsed: DataFrame) -> DataFrame:
    """Request columns with whether the body parsed, is an object, and its resource."""
    return parsed.select(
        "envelope_id", "endpoint", "season", "game_id", "fetched_at", "parsed", "is_object", "resource"
    )


def result_sets(parsed: DataFrame) -> DataFrame:
    """One row per yielded set of each parsed object envelope."""
    exploded = parsed.select("envelope_id", "endpoint", "source", F.explode("sets").alias("s"))
    return exploded.select(
        "envelope_id",
        F.col("s.set_pos").alias("set_pos"),
        "source",
        F.col("s.name_text").alias("name"),
        F.size("s.headers").cast("bigint").alias("header_count"),
        F.size("s.rows").cast("bigint").alias("row_count"),
    ).withColumn(
        "header_count", F.when(F.col("header_count") >= 0, F.col("header_count"))
    ).withColumn("row_count", F.when(F.col("row_count") >= 0, F.col("row_count")))


def set_name_table(parsed: DataFrame) -> DataFrame:
    """Distinct string set names with their snake_case table names."""
    names = parsed.select(F.explode("sets.name_text").alias("name")).where(F.col("name").isNotNull()).distinct()
    return names.select("name", snake_case("name").alias("snake_name"))


def table_names(valid: DataFrame) -> DataFrame:
    """Per set of each valid envelope: base snake_case name and suffixed table name.

    The k-th set sharing a base within an envelope gets ``base_k`` (k >= 2).
    Names are never checked against each other beyond that.
    """
    with_bases = valid.withColumn("bases", F.transform("sets", lambda s: snake_case(s["name_text"])))
    named = with_bases.withColumn(
        "table_names",
        F.expr(
            """transform(bases, (b, i) -> CASE
                 WHEN size(filter(slice(bases, 1, i + 1), x -> x = b)) = 1 THEN b
                 ELSE concat(b, '_', CAST(size(filter(slice(bases, 1, i + 1), x -> x = b)) AS STRING)) END)"""
        ),
    )
    return named


def uniquified(valid: DataFrame) -> DataFrame:
    named = table_names(valid)
    return named.select(
        "envelope_id", F.posexplode("table_names").alias("set_pos", "table_name")
    ).withColumn("set_pos", F.col("set_pos").cast("bigint"))


def nested_cells(parsed: DataFrame) -> DataFrame:
    """Columns holding object or array cells in well-shaped sets, with counts."""
    shaped = with_kinds(parsed).select(
        "envelope_id",
        F.explode(
            F.filter(
                "sets",
                lambda s: s["headers"].isNotNull()
                & s["rows"].isNotNull()
                & ~F.exists(s["header_names"], lambda h: h.isNull())
                & F.forall(s["rows"], lambda r: r.isNotNull() & (F.size(r) == F.size(s["headers"]))),
            )
        ).alias("s"),
    )
    per_col = shaped.select(
        "envelope_id",
        F.col("s.set_pos").alias("set_pos"),
        F.posexplode(
            F.expr(
                "transform(s.header_names, (h, p) -> named_struct('header', h, 'cells', "
                "CAST(size(filter(s.kinds, k -> k[p] = 5)) AS BIGINT)))"
            )
        ).alias("col_pos", "c"),
    )
    return per_col.where(F.col("c.cells") > 0).select(
        "envelope_id", "set_pos", F.col("col_pos").cast("bigint").alias("col_pos"),
        F.col("c.header").alias("header"), F.col("c.cells").alias("cells"),
    )


# SQL: which kinds of cells stand under the header at position ``p`` of set ``s``, a bit for each kind.
_MASK = "aggregate(s.kinds, 0, (acc, k) -> acc | shiftleft(1, coalesce(k[p], 0)))"


def first_set_as_text() -> Column:
    """The first set with its cells as text and, in ``masks``, the kinds of cells under each header.

    Together they say as much as the VARIANT cells, cost far less to store and to read, and give the types of
    the columns without a look at any cell.
    """
    return F.expr(f"""get(transform(slice(sets, 1, 1), s -> named_struct(
        'header_names', s.header_names, 'masks', transform(s.header_names, (h, p) -> {_MASK}),
        'rows', CAST(s.rows AS array<array<string>>))), 0)""")


def column_types(valid: DataFrame, pool: tuple[str, ...] = ("endpoint", "table_name", "header")) -> DataFrame:
    """Per (endpoint, table_name, header), or per ``pool``: the Spark type of its pooled cells.

    Each set-header summarises its cells as a bit mask of kinds inside the
    row, so only one small row per column crosses the shuffle.
    """
    per_header = with_kinds(valid).select(
        "endpoint",
        F.explode(
            F.expr(
                f"""flatten(transform(sets, s -> transform(s.header_names, (h, p) -> named_struct(
                     'table_name', NULL, 'name', s.name_text, 'header', h, 'pos', p,
                     'mask', {_MASK}))))"""
            )
        ).alias("c"),
    )
    per_header = per_header.select(
        "endpoint",
        snake_case(F.col("c.name")).alias("table_name"),
        F.col("c.header").alias("header"),
        F.col("c.pos").alias("pos"),
        F.col("c.mask").alias("mask"),
    )
    return types_of_masks(per_header, pool)


def types_of_masks(per_header: DataFrame, pool: tuple[str, ...]) -> DataFrame:
    """The Spark type of each column, named by ``pool``, from rows of ``pos`` and ``mask``."""
    agg = per_header.groupBy(*pool).agg(
        F.bit_or("mask").alias("mask"), F.min("pos").alias("first_pos")
    )
    seen = F.col("mask").bitwiseAND(F.lit(0b111110))  # ignore the null kind
    spark_type = (
        F.when(seen == 0, "string")
        .when(seen == (1 << KIND_INT), "bigint")
        .when(seen.bitwiseAND(F.lit(~((1 << KIND_INT) | (1 << KIND_NUMBER)) & 0b111110)) == 0, "double")
        .when(seen == (1 << KIND_BOOL), "boolean")
        .otherwise("string")
    )
    return agg.select(*pool, spark_type.alias("spark_type"), "first_pos")


def primary_sets(valid: DataFrame) -> DataFrame:
    """The first set by position of each envelope, as struct column ``s``."""
    return valid.withColumn("s", F.try_element_at("sets", F.lit(1))).drop("sets")


def cell_value(row: Column, header_names: Column, header: str, spark_type: str) -> Column:
    """The cell under ``header`` (by name, not position), cast to ``spark_type``.

    A missing header gives null; strings are taken as written, numbers as
    their decimal text when the column is text.
    """
    pos = F.nullif(F.array_position(header_names, F.lit(header)), F.lit(0))
    cell = F.try_element_at(row, pos.cast("int"))
    return F.try_variant_get(cell, "$", spark_type)


def bind_rows(sets_df: DataFrame, columns: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """Explode struct ``s`` into one row per rowSet row, binding cells by header name as ``cell_value`` does.

    ``columns`` lists (header, spark type); ``keep`` lists columns copied
    from the envelope. Adds ``row_pos``. Headers are looked up once per set.
    Cells are VARIANT or, after ``first_set_as_text``, text.
    """
    places = F.array(*[F.nullif(F.array_position("s.header_names", F.lit(h)), F.lit(0)).cast("int") for h, _ in columns])
    exploded = sets_df.select(*keep, places.alias("_places"), F.posexplode("s.rows").alias("row_pos", "_row"))
    as_text = exploded.schema["_row"].dataType.elementType == T.StringType()
    out = [F.col(k) for k in keep] + [F.col("row_pos").cast("bigint").alias("row_pos")]
    for i, (header, spark_type) in enumerate(columns):
        cell = F.try_element_at("_row", F.col("_places")[i])
        out.append((cell.try_cast(spark_type) if as_text else F.try_variant_get(cell, "$", spark_type)).alias(header))
    return exploded.select(*out)


def latest_per_unit(envelopes: DataFrame, unit: list[str]) -> DataFrame:
    """The winning fetch of each unit: latest fetched_at, ties to the greatest envelope_id.

    Works on the narrow request columns only, so the body does not cross the
    window shuffle; join the winners back to read their bodies. Adds
    ``fetches``, the number of distinct envelope_ids of the unit.
    """
    narrow = envelopes.select(*unit, "envelope_id", "fetched_at").dropDuplicates(["envelope_id"])
    agg = narrow.groupBy(*unit).agg(
        F.max_by(F.struct("fetched_at", "envelope_id"), F.struct("fetched_at", "envelope_id")).alias("w"),
        F.count(F.lit(1)).alias("fetches"),
    )
    return agg.select(*unit, F.col("w.envelope_id").alias("envelope_id"), F.col("w.fetched_at").alias("fetched_at"), "fetches")


def select_by_game_header(parsed: DataFrame) -> DataFrame:
    """The first object entry of a non-empty 'resultSets' array whose headers contain 'GAME_ID'.

    Lenient: the envelope need not be valid and 'resultSet' is ignored.
    Adds struct ``hit`` with the set's name, row values and GAME_ID position.
    """
    hits = parsed.where(F.col("is_object") & (F.col("source") == "resultSets") & (F.col("container_kind") == "list"))
    hits = hits.withColumn(
        "hit",
        F.expr(
            "try_element_at(filter(sets, s -> array_contains(s.header_names, 'GAME_ID')), 1)"
        ),
    ).where(F.col("hit").isNotNull())
    return hits

