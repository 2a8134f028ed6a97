"""A plain-Python reading of archived responses, used as an independent check."""

from __future__ import annotations

import json

import pandas as pd


def valid_primary(doc):
    """First result set of a well-formed response, or None (mirrors the published rules)."""
    if not isinstance(doc, dict):
        return None
    container = doc["resultSets"] if "resultSets" in doc else doc.get("resultSet", None)
    if "resultSets" not in doc and "resultSet" not in doc:
        return None
    sets = [s for s in container if isinstance(s, dict)] if isinstance(container, list) else (
        [container] if isinstance(container, dict) else None)
    if not sets:
        return None
    for s in sets:
        name, headers, rows = s.get("name"), s.get("headers"), s.get("rowSet")
        if not isinstance(name, str) or not name or not isinstance(headers, list) or not isinstance(rows, list):
            return None
        if not all(isinstance(h, str) for h in headers):
            return None
        for r in rows:
            if not isinstance(r, list) or len(r) != len(headers) or any(isinstance(c, (dict, list)) for c in r):
                return None
    return sets[0]


def parse(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


def winners(env: pd.DataFrame, unit: list[str]) -> pd.DataFrame:
    """Latest fetch per unit; ties go to the greatest envelope_id."""
    env = env.drop_duplicates("envelope_id")
    return env.sort_values(["fetched_at", "envelope_id"]).groupby(unit, dropna=False).tail(1)
