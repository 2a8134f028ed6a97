"""Near-duplicate embeddings against all pairs; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from hoopline.llm import embedding_dedup
from hoopline.llm.embedding_dedup import near_vectors

SCHEMA = "vec_id bigint, embedding array<double>, label int, node bigint, keys string"


def expected(rows: list[tuple], cosine: float) -> dict[int, tuple]:
    plain = lambda v: v is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    use = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i is not None and label is not None and plain(v)]
    near = {i: [j for j, w, other in use if j != i and other == label and len(v) == len(w) and v @ w >= cosine] for i, v, label in use}
    result = {i: (0, i, True) for i, _, _ in rows if i is not None}
    for start in sorted(near):
        reached, todo = {start}, [start]
        while todo:
            new = set(near[todo.pop()]) - reached
            reached |= new
            todo += new
        result[start] = (len(near[start]), min(reached), min(reached) == start)
    return result


def check(spark, rows, cosine=0.98):
    found = near_vectors(spark.createDataFrame([(*row, 1, "k") for row in rows], SCHEMA), cosine).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == expected(rows, cosine) and len(found) == len(expected(rows, cosine))


def families(count: int, size: int, seed: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    centres = np.repeat(draw.normal(size=(count, 64)), size, axis=0)
    vectors = centres + draw.normal(size=centres.shape) * 0.08
    return [(i * 3, v.tolist(), i % 2 if count > 3 else 0) for i, v in enumerate(vectors)]


def test_links_equal_all_pairs(spark):
    rows = families(25, 12, 1)
    one = rows[0][1]
    rows += [(1000 + i, one, 0) for i in range(40)] + [(2000, (np.array(one) * 7).tolist(), 0), (2001, one, None)]
    odd = [None, [], [0.0] * 64, [1.0, None] * 32, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0, 2.0], [2.0, 4.0], [1e300] * 64]
    check(spark, rows + [(3000 + i, v, 1) for i, v in enumerate(odd)] + [(None, one, 0)])


def test_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64 * 20)
    monkeypatch.setattr(embedding_dedup, "TILE", 100)
    check(spark, families(2, 90, 2))


def test_one_family_stays_whole(spark):
    check(spark, families(1, 300, 3))
    check(spark, families(3, 100, 4))


def test_repeated_rows_count_once_and_no_rows_give_none(spark):
    rows = [(1, [1.0, 0.0], 3), (1, [1.0, 0.0], 3), (2, [1.0, 0.01], 3)]
    found = near_vectors(spark.createDataFrame([(*row, 1, "k") for row in rows], SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
