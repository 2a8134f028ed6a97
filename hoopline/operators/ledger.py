"""The completion ledger: which units of work are done.

The ledger is an append-only table ``(domain, key, completed_at)``; a mark
appends a row, a repeat mark appends a later time, and the current state is
the latest time per key. Membership tests are semi and anti joins against
the whole ledger, so a table of keys of any size is tested in one pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import pad_game_id
from hoopline.functions.json_text import STRICT, is_one_json_value, one_json_value
from hoopline.operators.envelopes import LARGE_BODY

LEDGER_SCHEMA = "domain string, key string, completed_at timestamp"


def domain_keys(ledger: DataFrame, domain: str) -> DataFrame:
    return ledger.where(F.col("domain") == domain).select(F.col("key").alias("_key")).distinct()


def pending_keys(keys: DataFrame, key_col: str, ledger: DataFrame, domain: str) -> DataFrame:
    """Rows of ``keys`` whose key is not completed in ``domain`` (exact text; repeats kept)."""
    done = domain_keys(ledger, domain)
    return keys.join(done, F.col(key_col) == F.col("_key"), "left_anti")


def completed_keys(keys: DataFrame, key_col: str, ledger: DataFrame, domain: str) -> DataFrame:
    """Distinct completed keys of ``keys`` with their latest completion time."""
    latest = ledger.where(F.col("domain") == domain).groupBy(F.col("key").alias("_key")).agg(
        F.max("completed_at").alias("completed_at"))
    distinct_keys = keys.select(F.col(key_col).alias(key_col)).distinct()
    return distinct_keys.join(latest, F.col(key_col) == F.col("_key"), "inner").select(key_col, "completed_at")


def pending_padded(keys: DataFrame, key_col: str, ledger: DataFrame, domain: str) -> DataFrame:
    """Like ``pending_keys`` but both sides compared after restoring leading zeros."""
    done = ledger.where(F.col("domain") == domain).select(pad_game_id("key").alias("_key")).distinct()
    return keys.join(done, pad_game_id(key_col) == F.col("_key"), "left_anti")


def marks(keys: DataFrame, key_col: str, domain: str, at: datetime | F.Column) -> DataFrame:
    """Ledger rows marking the distinct non-empty keys of ``keys`` at time ``at``.

    Empty or null keys and an empty domain are refused: they produce no mark.
    """
    if not domain:
        raise ValueError("a ledger domain must be a non-empty string")
    at_col = at if isinstance(at, F.Column) else F.lit(at).cast("timestamp")
    k = keys.select(F.col(key_col).cast("string").alias("key")).where(
        F.col("key").isNotNull() & (F.length("key") > 0)).distinct()
    return k.select(F.lit(domain).alias("domain"), "key", at_col.alias("completed_at"))


def snapshot(ledger: DataFrame) -> DataFrame:
    """Latest completion per (domain, key) and the number of marks, repeats included."""
    return ledger.groupBy("domain", "key").agg(F.max("completed_at").alias("completed_at"), F.count(F.lit(1)).alias("marks"))


def state(ledger: DataFrame) -> DataFrame:
    """Latest completion per (domain, key)."""
    return ledger.groupBy("domain", "key").agg(F.max("completed_at").alias("completed_at"))


def with_marks(ledger: DataFrame, new: DataFrame) -> DataFrame:
    """The state of ``ledger`` once ``new`` marks are set: a marked key has the mark's time, even where the
    ledger holds a later one."""
    return state(ledger.join(new, ["domain", "key"], "left_anti")).unionByName(state(new))


def forget(ledger: DataFrame, domain: str | None) -> DataFrame:
    """The ledger without ``domain``'s rows; ``None`` forgets every domain."""
    if domain is None:
        return ledger.where(F.lit(False))
    return ledger.where(F.col("domain") != domain)


def manifest_rows(manifests: DataFrame, large: int = LARGE_BODY) -> DataFrame:
    """Ledger rows from manifest bodies of the form {domain: {key: ISO time}}.

    Bodies that are not JSON objects give nothing; domains whose value is not
    an object are dropped; a value that is not an ISO-8601 time gives a null
    time. A body of more than ``large`` bytes that one VARIANT cannot hold is
    read as plain maps of text; there, a key written twice gives two rows.
    """
    doc = manifests.select("path", "body", one_json_value(manifests.sparkSession, "body").alias("doc"))
    return _ledger_rows(doc, large)


def _ledger_rows(doc: DataFrame, large: int) -> DataFrame:
    """Ledger rows of manifests whose ``doc`` is the parsed body, or null where the body is invalid or too large."""
    members = "map<string,variant>"
    text = "CASE WHEN schema_of_variant(t) = 'STRING' THEN variant_get(t, '$', 'string') END"
    parsed = f"""transform_values(try_variant_get(doc, '$', '{members}'),
        (domain, v) -> transform_values(try_variant_get(v, '$', '{members}'), (key, t) -> {text}))"""
    as_text = f"from_json({{}}, 'map<string,string>', {STRICT})"
    in_parts = f"""CASE WHEN doc IS NULL AND octet_length(body) > {large} AND {is_one_json_value('body')}
        THEN transform_values({as_text.format('body')}, (domain, v) -> {as_text.format('v')}) END"""
    doms = doc.select("path", F.explode(F.expr(f"coalesce({parsed}, {in_parts})")).alias("domain", "keys"))
    rows = doms.select("path", "domain", F.explode("keys").alias("key", "at"))
    at = F.col("at")
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
    # A time without a zone designator is UTC, whatever the session time zone.
    zoned = F.when(at.rlike(r"(Z|[+-]\d{2}:\d{2})$"), at).otherwise(F.concat(at, F.lit("Z")))
    return rows.select("path", "domain", "key", F.when(at.rlike(iso), F.try_to_timestamp(zoned)).alias("completed_at"))
