"""Exact top-k inner-product search with vector-approximation files.

Vectors lie on an integer grid. Beside them stands a file of approximations: every component reduced
to one of 16 cells. A query first scans only the cells, which bound each score from above and below,
then reads exact vectors in the order of their upper bounds and stops once no unread vector can reach
its kth score. Queries and vectors are dealt in blocks; a block of queries searches each block of
vectors in a task of its own, and the small winners' lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block of vectors or of queries.
VECTOR_BLOCK, QUERY_BLOCK = 20_000, 1_000
CELLS = 16


def on_grid(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x), or null if a component is null or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    cells = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return F.when(vector.isNotNull() & ~F.exists(vector, bad), cells)


def approximate(exact: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of each component between its least and greatest value, with the cells' middles and half widths."""
    low = exact.min(0)
    width = (exact.max(0) - low) / CELLS + 1e-9
    cells = np.minimum((exact - low) // width, CELLS - 1).astype(np.uint8)
    return cells, low + width / 2, width


def search_block(names: np.ndarray, exact: np.ndarray, query_names: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """query, vector and score of each query's k best vectors in a block, ties to the smaller name."""
    cells, middle, width = approximate(exact)
    spread = np.abs(queries) @ (width / 2) * (1 + 1e-9) + 1e-6
    for q, query in enumerate(queries):
        guess = cells @ (query * width) + query @ middle
        other = names != query_names[q]
        most = guess + spread[q]
        most[~other] = -np.inf
        certain = guess[other] - spread[q]
        if len(certain) > k:  # k vectors surely reach this score, so what cannot is left unread
            least = np.partition(certain, -k)[-k]
            found = np.flatnonzero(most >= least)
        else:
            found = np.flatnonzero(other)
        found = found[np.argsort(-most[found])]
        best, at = np.empty((0, 2)), 0
        while at < len(found) and (len(best) < k or most[found[at]] >= best[-1, 0]):
            read = found[at : at + 4 * k]
            seen = np.concatenate([best, np.stack([exact[read] @ query, names[read]], 1)])
            best, at = seen[np.lexsort((seen[:, 1], -seen[:, 0]))][:k], at + 4 * k
        yield from ((int(query_names[q]), int(n), int(s)) for s, n in best)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k highest inner products of each query.

    ``vectors`` has vec_id (below 2**53) and embedding; rows where ``is_query`` holds are the queries,
    and every other row is a candidate for each. Components are taken as floor(scale * x), so scores are
    exact integers, and ties go to the smaller vec_id. With fewer than k candidates all are returned.
    Vectors that are null, hold a null or non-finite component or lack a vec_id take no part; vectors of
    unequal length stop the job. Of rows that repeat a vec_id one takes part. An empty table gives no
    rows; other columns are ignored.
    """
    grid = vectors.select(F.col("vec_id").cast("bigint"), on_grid(F.col("embedding"), scale).alias("exact"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    grid = grid.where("vec_id is not null and size(exact) > 0").dropDuplicates(["vec_id"])
    sizes = grid.agg(F.count("*"), F.count_if("asks")).first()
    n_vectors, n_queries = (-(-n // size) or 1 for n, size in zip(sizes, (VECTOR_BLOCK, QUERY_BLOCK)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored_side = grid.select("vec_id", "exact", block(n_vectors).alias("v"), every(n_queries).alias("q"))
    asking_side = grid.where("asks").select("vec_id", "exact", block(n_queries).alias("q"), every(n_vectors).alias("v"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            (names, exact), (query_names, queries) = (
                (np.asarray(t["vec_id"]), np.array(t["exact"].to_pylist(), np.float64)) for t in (left, right)
            )
            rows = list(search_block(names, exact, query_names, queries, k))
        columns = zip(*rows) if rows else ((), (), ())
        return pa.table({c: pa.array(v, pa.int64()) for c, v in zip(("query_id", "vec_id", "score"), columns)})

    pairs = stored_side.groupBy("v", "q").cogroup(asking_side.groupBy("v", "q"))
    found = pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
