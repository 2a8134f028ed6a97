"""Every job with SQL kept beside it returns the same multiset of rows as the SQL.

The SQL restates each result from the table definitions; it runs in DuckDB
over the same Parquet files, on the small tables and on the odd tables
(nulls, repeated rows and keys, unpadded IDs).
"""

from __future__ import annotations

import importlib
import re

import pytest

from compare import assert_same, duck

MODULES = ["stats", "plays", "runs", "storage", "landing", "loads"]


def _cases():
    cases = []
    for m in MODULES:
        mod = importlib.import_module(f"hoopline.plans.{m}")
        for const in dir(mod):
            if re.fullmatch(r"[A-Z][A-Z0-9_]*_SQL", const):
                cases.append((m, const[:-4].lower()))
    return cases


CASES = _cases()


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duck(small_dir)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_restated_sql(spark, connections, which, module, name):
    folder, con = connections[which]
    mod = importlib.import_module(f"hoopline.plans.{module}")
    df = getattr(mod, name)(spark, folder)
    assert_same(df, con, getattr(mod, name.upper() + "_SQL"))
