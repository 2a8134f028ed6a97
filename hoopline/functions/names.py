"""Name functions: snake_case table names and canonical label sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snake_case(c) -> Column:
    """CamelCase to snake_case in four steps.

    1. '_' between any character and a following capital-plus-lower-case run;
    2. '_' between a lower-case letter or digit and a following capital;
    3. lower-case; 4. strip leading and trailing '_'. Only ASCII letters split.
    """
    c = F.col(c) if isinstance(c, str) else c
    step1 = F.regexp_replace(c, r"(.)([A-Z][a-z]+)", "$1_$2")
    step2 = F.regexp_replace(step1, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.btrim(F.lower(step2), F.lit("_"))


def label_string(labels) -> Column:
    """A label list as 'k1=v1,k2=v2' sorted by key ('' when empty).

    Labels are an array of (key, value) structs in any order; sorting the
    structs sorts by key, then value.
    """
    labels = F.col(labels) if isinstance(labels, str) else labels
    pairs = F.transform(F.array_sort(labels), lambda kv: F.concat(kv["key"], F.lit("="), kv["value"]))
    return F.array_join(pairs, ",")


def label_value(labels, key: str) -> Column:
    """The value of one label key, or null."""
    labels = F.col(labels) if isinstance(labels, str) else labels
    hit = F.filter(labels, lambda kv: kv["key"] == F.lit(key))
    return F.try_element_at(hit, F.lit(1))["value"]
