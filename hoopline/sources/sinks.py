"""Table sinks and the matching readers.

* ``write_csv``: one flat UTF-8 CSV with a header, written through Spark's
  file committer (a failed job leaves no visible part file), then moved into
  place as the only file of its folder.
* ``write_table``: a season-partitioned table; a write replaces only the
  season partitions it carries (dynamic partition overwrite).
* ``read_csv_table`` / ``read_table``: read back with a declared schema;
  a missing path or a header-only file is an empty table, not an error.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

_UNSAFE = re.compile(r"[/\\]")


class FlatTableError(ValueError):
    """A table with nested (array, map or struct) columns was given to a flat sink."""


def check_name(name: str) -> str:
    """Refuse empty names, '.', '..' and names containing a slash or backslash."""
    if not name or name in (".", "..") or _UNSAFE.search(name):
        raise ValueError(f"unsafe table name: {name!r}")
    return name


def nested_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]


def check_flat(df: DataFrame, name: str) -> None:
    bad = nested_columns(df)
    if bad:
        raise FlatTableError(f"table {name!r} has nested columns: {', '.join(bad)}")


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as ``<folder>/<name>.csv`` (one file), replacing an earlier one; returns its path.

    A single file needs a single writer task. The rows are first stored in
    parallel, by column, so that this task reads a fraction of what shuffled
    rows would take. The commit happens in a staging folder next to the target
    and the finished file is renamed over the old one, so a failed write leaves
    no partial file.
    For large tables prefer ``write_table``, which writes in parallel.
    """
    check_name(name)
    check_flat(df, name)
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging_{name}"
    rows = f"{staging}_{uuid.uuid4().hex[:12]}"
    in_one_task(df, rows).write.mode("overwrite").options(**CSV_OPTIONS).csv(staging)
    fs, stage_path, jvm = _jvm_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.csv")
    if not parts:
        # An empty table: write the header line only.
        out = fs.create(target, True)
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        out.close()
    else:
        _replace(spark, parts[0], target)
    # Both folders were made by this call.
    fs.delete(stage_path, True)
    fs.delete(jvm.org.apache.hadoop.fs.Path(rows), True)
    return target.toString()


def _replace(spark: SparkSession, src, dst) -> None:
    """Rename ``src`` onto ``dst`` atomically, replacing an earlier file of that name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(src, dst, opts)


def lines_are_rows(spark: SparkSession, path: str) -> bool:
    """Whether every line of a CSV is a row of its own, so that tasks may read parts of the file.

    A row that goes on in the next line has an odd number of quotes in its first one. Carriage returns and
    lines of blanks alone also mean something else to a reader that works line by line.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    unsafe = (quotes % 2 == 1) | F.contains(line, F.lit("\r")) | line.rlike(r"^[\x00-\x20]+$")
    return not spark.read.text(path, lineSep="\n").agg(F.bool_or(unsafe)).first()[0]


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV written by ``write_csv`` with a declared schema; missing path gives no rows.

    The file is read in parallel unless a text in it holds a line break.
    """
    fs, p, _ = _jvm_fs(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    options = CSV_OPTIONS | ({"multiLine": "false", "lineSep": "\n"} if lines_are_rows(spark, path) else {})
    return spark.read.schema(schema).options(**options).csv(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back: later steps see fixed rows, and the
    planner knows their size."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_one_task(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a single partition, read from the new folder ``path``, where its rows are stored in parallel."""
    return stored(df, path).coalesce(1)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str = "season") -> None:
    """Write partitioned by season; only the seasons present in ``df`` are replaced."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .save(path)
    )


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a stored table with a declared schema; a missing table is an empty one."""
    fs, p, _ = _jvm_fs(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)
