"""The Merkle manifest against a tree built by hand; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hoopline.llm import manifest as m

SCHEMA = "doc_id bigint, text string, lang string, path string, place int, top string"


def digest(*inputs: str) -> str:
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def leaf(doc_id, text) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)])


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The top, and for each node its siblings up to there."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
    top, above = tree([digest(*run) for run in runs], fanout)
    return top, [run[:k] + run[k + 1 :] + above[i] for i, run in enumerate(runs) for k in range(len(run))]


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    groups: dict = {}
    for doc_id, text, lang in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, text), doc_id))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([r[2] for r in sorted(groups[g])], fanout) for g in order]
    root, above = tree([top for top, _ in trees], fanout)
    return [
        (row[3], row[2], top, root, digest(*path, *upper))
        for g, (top, paths), upper in zip(order, trees, above)
        for row, path in zip(sorted(groups[g]), paths)
    ]


def made(spark, rows):
    return spark.createDataFrame([(*row, "p", 7, "t") for row in rows], SCHEMA)


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_tree_built_by_hand(spark, monkeypatch, fanout):
    monkeypatch.setattr(m, "RUN", 16)  # so that the trees have several floors of runs
    rows = [(i, f"text {i}" * (i % 3), "en") for i in range(301)] + [(i, None, "de") for i in range(17)]
    rows += [(5, "same", "fr")] * 4 + [(5, "other", "fr"), (None, "no id", "fr"), (1, "alone", "é"), (2, "", None), (3, "ß", None)]
    found = m.manifest(made(spark, rows), "lang", "doc_id", m.leaf_digest(F.col("doc_id"), F.col("text")), fanout, shout=F.upper("text"))
    proof = m.proof_digest(F.col("path"))
    got = found.select("doc_id", "leaf", "subroot", "root", proof, (m.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("ok"), "shout")
    got = got.collect()
    assert all(r.ok for r in got) and {r.shout for r in got} >= {"TEXT 1", "SAME", "", None}
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, expected(rows, fanout)))


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = [(i, "text", "en") for i in range(5)]
    columns = [F.col("doc_id"), F.col("text")]
    changed = m.leaf_digest(F.col("doc_id"), F.concat("text", F.lit("!")))
    found = m.manifest(made(spark, rows), "lang", "doc_id", m.leaf_digest(*columns), changed=changed)
    assert not found.where(m.fold(F.col("changed"), F.col("path")) == F.col("root")).count()


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    only = m.manifest(made(spark, [(1, "a", None)]), "lang", "doc_id", m.leaf_digest(F.col("doc_id"), F.col("text"))).collect()
    assert [(r.leaf, r.subroot, r.root, r.path) for r in only] == [(leaf(1, "a"),) * 3 + ([],)]
    assert m.manifest(made(spark, []), "lang", "doc_id", m.leaf_digest(F.col("text"))).collect() == []
