"""Near-duplicate embeddings, found by binary codes and confirmed on the vectors themselves.

1. Rotations are learned on a bounded sample so that the signs of the rotated components are balanced and
   lose little (iterative quantisation). Each vector gets one code per rotation.
2. Codes are cut into keys of 16 bits, each looked up in a Hamming table of its own: vectors that share a
   key in any table are compared by their components in 8 bits, whose rounding error is known, so no pair
   above the threshold is turned away there. Each bucket yields a spanning forest, never its pairs.
3. The forests join into families, to which the original vectors travel once. All pairs in a family are
   compared exactly; links are counted per vector, and again only a spanning forest leaves the task.

Buckets and families beyond a task's bound are split into blocks, and every two blocks meet in a task of
their own. Equal vectors are one member with a weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm.components import connected_components
from hoopline.llm.near_dedup import in_blocks
from hoopline.llm.staging import stored

#: Vectors to learn rotations from, rotations, keys cut from each rotation's code, and bits in a key.
SAMPLE, ROTATIONS, KEYS, KEY_BITS = 10_000, 3, 4, 16
#: Components that one block may hold (two blocks meet in a task), and scores worked out at once.
BLOCK, TILE = 1 << 21, 1 << 22

SKETCH = "vec_id bigint, label string, vector array<double>, dim int, digest binary, keys array<int>, small binary, scale double, error double"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotations(units: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Directions (a column for each bit) and the cut on each.

    Near copies within the sample count once, and a cut lies in the widest gap between the quartiles, so
    codes are balanced but no large family is cut in two.
    """
    places = np.arange(len(units))
    first = [~((units[i : i + 1024] @ units.T >= 0.9) & (places < places[i : i + 1024, None])).any(1) for i in range(0, len(units), 1024)]
    units = units[np.concatenate(first)]
    centred = units - units.mean(0)
    _, axes = np.linalg.eigh(centred.T @ centred)
    held, draw, found = centred @ axes, np.random.default_rng(5), []
    for _ in range(ROTATIONS):
        turn, _ = np.linalg.qr(draw.normal(size=axes.shape))
        for _ in range(rounds):
            codes = np.where(held @ turn >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(held.T @ codes)
            turn = left @ right
        found.append((axes @ turn)[:, : KEYS * KEY_BITS])
    directions = np.hstack(found)
    along = np.sort(np.vstack([units @ directions, np.zeros(directions.shape[1])]), axis=0)
    low = len(along) // 4
    at = low + np.diff(along, axis=0)[low : max(low + 1, 3 * len(along) // 4)].argmax(0)
    every = np.arange(directions.shape[1])
    return directions, (along[at, every] + along[at + 1, every]) / 2


def table_keys(units: np.ndarray, directions: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The key of each vector in each table."""
    signs = (units @ directions >= cuts).reshape(len(units), ROTATIONS, -1)
    width = signs.shape[2]
    tables = [signs[:, :, a : min(a + KEY_BITS, width)] for a in range(0, width, KEY_BITS)]
    return np.concatenate([t @ (1 << np.arange(t.shape[2])) for t in tables], axis=1).astype(np.int32)


def sketches(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared, with what the search needs, as ``SKETCH``."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    by_size: dict[int, list] = {}
    for vector in sample:
        by_size.setdefault(len(vector), []).append(vector)
    learned = {size: learn_rotations(unit_rows(np.array(rows))) for size, rows in by_size.items()}

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["vector"].value_lengths())
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                vector = np.asarray(rows["vector"].flatten()).reshape(-1, size)
                units = unit_rows(vector)
                if size not in learned:  # no vector of this length was in the sample
                    learned[size] = learn_rotations(np.eye(size))
                scale = np.abs(units).max(1) / 127
                small = np.rint(units / scale[:, None]).astype(np.int8)
                error = np.linalg.norm(units - small * scale[:, None], axis=1)
                digests = [xxhash.xxh3_128_digest(v.tobytes()) for v in vector]
                columns = [
                    rows["vec_id"], rows["label"], rows["vector"], pa.array(np.full(len(rows), size, np.int32)), pa.array(digests, pa.binary()),
                    pa.array(list(table_keys(units, *learned[size])), pa.list_(pa.int32())), pa.array([s.tobytes() for s in small], pa.binary()),
                    pa.array(scale), pa.array(error),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SKETCH.split(", ")])

    return vectors.mapInArrow(sketch, SKETCH)


def join_up(n: int, tiles: Iterator[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Spanning forest of a graph on 0..n-1, whose adjacency arrives as (first row, rows of booleans)."""
    group, edges = np.arange(n), []
    for start, linked in tiles:
        for i in np.flatnonzero(linked.any(1)):
            beside = np.flatnonzero(linked[i])
            groups, at = np.unique(group[beside], return_index=True)
            other = groups != group[start + i]
            if other.any():
                edges.extend((int(start + i), int(j)) for j in beside[at[other]])
                group[np.isin(group, groups)] = group[start + i]
    return edges


def tiles_of(n: int, linked: Callable[[slice], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    height = max(1, TILE // n)
    for start in range(0, n, height):
        yield start, linked(slice(start, start + height))


def blocks_of(rows: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` copied to all pairs of blocks of their group. Groups above one block are few: at most one
    for every ``BLOCK`` components of all vectors, so they are small enough to broadcast."""
    sizes = rows.groupBy(*group).agg(F.ceil(F.sum("dim") / BLOCK).alias("blocks")).where("blocks > 1")
    known = rows.join(F.broadcast(sizes), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("bigint")))
    known = known.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    return in_blocks(known, group, "node", F.col("blocks"))


def link_rows(a: list, b: list, n: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (a, b, n)], ["a", "b", "n"])


def candidates(members: DataFrame, cosine: float) -> DataFrame:
    """a, b: links whose components hold every pair that shares a key and may reach ``cosine``."""
    posted = members.select("node", "label", "dim", "small", "scale", "error", F.posexplode("keys").alias("table", "key"))
    key = ["label", "dim", "table", "key"]
    buckets = blocks_of(posted, key).groupBy(*key, "low", "high")
    buckets = buckets.agg(F.collect_list(F.struct("node", "small", "scale", "error")).alias("posts")).where(F.size("posts") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for posts in batch["posts"]:
                names, small, scale, error = (np.asarray(c) if c.type != pa.binary() else c for c in posts.values.flatten())
                rough = np.frombuffer(b"".join(small.to_pylist()), np.int8).reshape(len(names), -1) * scale[:, None]
                least = cosine - 1e-9 - error  # what rounding may have taken from a pair
                near = lambda rows: rough[rows] @ rough.T >= least - (1 + error) * error[rows, None]
                links.update((int(names[i]), int(names[j])) for i, j in join_up(len(names), tiles_of(len(names), near)))
            a, b = zip(*links) if links else ((), ())
            yield link_rows(a, b, [0] * len(a))

    return buckets.select("posts").mapInArrow(compare, "a bigint, b bigint, n bigint").select("a", "b").distinct()


def exact_links(members: DataFrame, families: DataFrame, cosine: float) -> DataFrame:
    """Links of a spanning forest in a and b (n is 0), and n, the members that a links to (b is null)."""
    sent = blocks_of(members.join(families, "node"), ["family"]).groupBy("family", "low", "high")
    sent = sent.agg(F.collect_list(F.struct("node", "own", "weight", "vector")).alias("members")).where(F.size("members") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, members in zip(batch["low"].to_pylist(), batch["high"].to_pylist(), batch["members"]):
                names, own, weight, vector = members.values.flatten()
                names, own, weight = map(np.asarray, (names, own, weight))
                units = unit_rows(np.asarray(vector.flatten()).reshape(len(names), -1))
                linked_to = np.zeros(len(names), np.int64)

                def near(rows: slice) -> np.ndarray:
                    linked = units[rows] @ units.T >= cosine
                    if low != high:  # pairs within a block meet elsewhere
                        linked &= own[rows, None] != own
                    linked[np.arange(len(linked)), np.arange(len(names))[rows]] = False
                    linked_to[rows] = linked @ weight
                    return linked

                forest = join_up(len(names), tiles_of(len(names), near))
                a, b = [names[i] for i, _ in forest], [names[j] for _, j in forest]
                some = linked_to > 0
                yield link_rows([*a, *names[some]], [*b, *[None] * some.sum()], [*[0] * len(a), *linked_to[some]])

    return sent.select("low", "high", "members").mapInArrow(compare, "a bigint, b bigint, n bigint")


def with_class(rows: DataFrame, classes: DataFrame, key: list[str], total: int) -> DataFrame:
    """Join ``classes`` to ``rows``; the at most 1000 classes that hold a thousandth of all rows are broadcast,
    so that their rows stay in place."""
    heavy = F.col("weight") * 1000 > total
    frequent = classes.where(heavy)
    return rows.join(F.broadcast(frequent), key).unionByName(rows.join(F.broadcast(frequent), key, "left_anti").join(classes.where(~heavy), key))


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vec_id: n_links, the other vectors linked directly; component_id, the smallest vec_id
    reachable over links; and kept, whether that is its own.

    Vectors are linked when their labels are equal and not null and their cosine, in double precision, is
    ``cosine`` or more. Every link reported is true. One may be missed if its vectors share no key and
    are in no other way connected: fewer than 1 % of the pairs exactly at 0.98, and fewer above. Vectors that
    are null, empty, zero or hold a null or non-finite component link with nothing; so do vectors of
    different length with each other. Of rows that repeat a vec_id, the one with the greatest label and
    vector counts. Rows without a vec_id are left out. An empty table gives no rows; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.struct(F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector")).alias("v"))
    rows = stored(rows.where("vec_id is not null").groupBy("vec_id").agg(F.max("v").alias("v")).select("vec_id", "v.*"), "vectors")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("label").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)
    known = stored(sketches(rows.where(usable)), "sketches")

    alike = ["label", "dim", "digest"]
    classes = known.groupBy(*alike).agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
    classes = stored(classes, "classes")
    members = known.join(classes.select(F.col("node").alias("vec_id"), "node", "weight"), "vec_id")
    found = connected_components(candidates(members, cosine)).withColumnRenamed("root", "family")
    compared = stored(exact_links(members.select("node", "dim", "weight", "vector"), found, cosine), "links")
    counts = compared.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "node")
    roots = connected_components(compared.where("b is not null").select("a", "b"))
    judged = classes.join(counts, "node", "left").join(roots, "node", "left").select(
        *alike, "weight", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"),
    )
    linked = with_class(known.select("vec_id", *alike), judged, alike, known.count()).select("vec_id", "n_links", "component_id")
    linked = linked.unionByName(rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
