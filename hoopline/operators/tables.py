"""Table shaping: stamping key columns, padding IDs, dropping reloaded rows, stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import pad_game_id


def find_column(df: DataFrame, name: str) -> str | None:
    """The column called ``name`` in any letter case, or None."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def ensure_season(df: DataFrame, season) -> DataFrame:
    """Prepend ``season`` unless a column named season exists in any case."""
    if find_column(df, "season") is not None:
        return df
    value = season if isinstance(season, F.Column) else F.lit(season).cast("string")
    return df.select(value.alias("season"), *[F.col(f"`{c}`") for c in df.columns])


def ensure_game_columns(df: DataFrame, season, game_id) -> DataFrame:
    """Season first, then game_id second, each unless present in any letter case."""
    out = ensure_season(df, season)
    if find_column(out, "game_id") is not None:
        return out
    value = game_id if isinstance(game_id, F.Column) else F.lit(game_id).cast("string")
    cols = [F.col(f"`{c}`") for c in out.columns]
    return out.select(cols[0], value.alias("game_id"), *cols[1:])


def pad_ids(df: DataFrame, col: str = "game_id") -> DataFrame:
    """Distinct stored IDs with their zero-padded form."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().select(col, pad_game_id(col).alias("padded"))


def drop_pending_rows(stored: DataFrame, pending_ids: DataFrame, pending_col: str = "game_id") -> DataFrame:
    """Stored rows whose padded game ID is not about to be reloaded; IDs come back padded.

    The stored table's ID column is found in any letter case.
    """
    id_col = find_column(stored, "game_id")
    if id_col is None:
        raise ValueError("stored table has no game_id column")
    pend = pending_ids.select(pad_game_id(pending_col).alias("_pend")).distinct()
    padded = stored.withColumn(id_col, pad_game_id(id_col))
    return padded.join(pend, F.col(id_col) == F.col("_pend"), "left_anti")


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union-all by column name (any letter case); missing columns become null.

    Columns follow the first table, then new columns of later tables in order.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
