"""Helpers shared by the training-data operators: stored intermediate tables and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, so that later steps neither
    repeat its work nor depend on executors that made it."""
    path = f"{run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` bears it (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
