"""Parsing of JSON text that must hold exactly one well-formed value."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def one_json_value(spark: SparkSession, text: str) -> Column:
    """The column ``text`` as VARIANT, or null unless it is one JSON value and nothing else.

    Spark's parser ignores what follows a value. Here the text is read as the first of two elements
    of a list, and any other text leaves the second one out of place. Of repeated keys the last counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = f"""try_parse_json(concat('[', {text}, ',"~end~"]'))"""
    ends = f"try_variant_get({pair}, '$[1]', 'string') = '~end~' and variant_get({pair}, '$[2]') is null"
    return F.expr(f"case when {ends} then variant_get({pair}, '$[0]') end")


#: Reads JSON as ``try_parse_json`` does, and text of any length.
STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647', 'columnNameOfCorruptRecord', '_unread')"


def is_one_json_value(text: str) -> str:
    """SQL: whether ``text`` is one JSON value and nothing else, whatever its size; nothing of it is kept.

    Counting finds text after the value but lets single quotes pass, which the strict reading of an
    object does not.
    """
    alone = f"""json_array_length(concat('[', {text}, ',"~end~"]')) = 2"""
    sound = f"from_json({text}, '`~end~` boolean, _unread string', {STRICT})._unread IS NULL"
    return rf"{alone} AND (NOT {text} RLIKE '^\\s*\\{{' OR {sound})"
