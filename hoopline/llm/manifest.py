"""Merkle manifest of a dataset: one digest that proves every row, and a short proof for each.

Rows are leaves. Within a group, leaves follow an order; every ``fanout`` consecutive nodes have one
parent, up to the group's subroot, and the groups' subroots have a root in the same way. The tree is
climbed with window functions: a node lies in the row of its first leaf, so its siblings stand a fixed
number of rows before and behind it, where lag and lead find them; first children hash the parents.

A window holds one run of leaves, never a whole group: the nodes above all runs are a table of their
own, smaller by the length of a run, and are climbed in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.llm.staging import stored

#: Leaves that one window may hold.
RUN = 1024


def digest(*inputs: Column) -> Column:
    """Lowercase hex SHA-256 of the inputs, one behind the other."""
    return F.sha2(F.concat(*inputs), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in ascending order (null first), without sorting them in one task.

    Rows are range-partitioned and stored, then each partition's rows are numbered from the sum of the
    sizes before it. Equal rows are told apart by an arbitrary tie-breaker, so they part evenly, too.
    """
    tied = rows.withColumn("tie", F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(*order, "tie").sortWithinPartitions(*order, "tie").drop("tie")
    at = F.monotonically_increasing_id()  # partition number above 33 bits of row number
    kept = stored(ranged.withColumn("part", F.shiftright(at, 33)).withColumn("line", at.bitwiseAND(F.lit((1 << 33) - 1))), "ordered")
    sizes = kept.groupBy("part").agg(F.count("*").alias("size"))  # one row per partition, so small enough to broadcast
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return kept.join(F.broadcast(bases), "part").withColumn("place", F.col("base") + F.col("line")).drop("part", "line", "base")


def climb(nodes: DataFrame, widest: int, fanout: int) -> DataFrame:
    """``nodes`` with ``path``, the siblings before and after each ancestor from the node itself upwards,
    and ``top``, the digest at the top of its tree.

    A node has a ``tree``, its ``place`` in it from 0, the ``size`` of that tree's level, and a digest,
    ``node``. ``widest`` is the greatest size. Nodes of a tree are worked on in runs.
    """
    run = fanout
    while run * fanout <= RUN:
        run *= fanout
    mine = Window.partitionBy("tree", "run").orderBy("place")
    rows = nodes.withColumn("run", F.floor(F.col("place") / run)).withColumn("up", F.col("node"))
    levels, span = [], 1
    while span < min(run, widest):
        slot = F.floor(F.col("place") / span) % fanout
        first = F.col("place") % span == 0  # the rows that hold this level's nodes
        joined = F.col("size") > span  # a level of one node is the top
        beside = [f"{side}{k}_{span}" for side in ("lag", "lead") for k in range(1, fanout)]
        found = [f("up", k * span).over(mine) for f in (F.lag, F.lead) for k in range(1, fanout)]
        rows = rows.withColumns(dict(zip(beside, found)))
        lags, leads = beside[: fanout - 1], beside[fanout - 1 :]
        none = F.lit("")
        older = [F.when(slot >= k, F.col(lags[k - 1])).otherwise(none) for k in range(fanout - 1, 0, -1)]
        younger = [F.when(slot + k < fanout, F.coalesce(leads[k - 1], none)).otherwise(none) for k in range(1, fanout)]
        level = f"level_{span}"
        rows = rows.withColumn(level, F.when(first & joined, F.struct(F.concat(*older).alias("before"), F.concat(*younger).alias("after"))))
        parent = F.when(joined, digest(F.col("up"), F.col(f"{level}.after"))).otherwise(F.col("up"))
        rows = rows.withColumn("up", F.when(F.col("place") % (span * fanout) == 0, parent)).drop(*beside)
        levels.append(level)
        span *= fanout
    # the latest row that holds a node of a level is the ancestor of all rows up to the next such row
    path = F.filter(F.array(*[F.last(c, ignorenulls=True).over(mine) for c in levels]), lambda s: s.isNotNull()) if levels else None
    empty = F.array().cast("array<struct<before: string, after: string>>")
    top = F.last("up", ignorenulls=True).over(mine)
    climbed = rows.select(*nodes.columns, "run", (empty if path is None else path).alias("path"), top.alias("top"))
    if widest <= run:
        return climbed.drop("run")
    higher = rows.where(F.col("place") % run == 0)
    higher = higher.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / run).alias("size"), F.col("up").alias("node"))
    above = climb(stored(higher, "runs"), -(-widest // run), fanout)
    above = above.select("tree", F.col("place").alias("run"), F.col("path").alias("above"), F.col("top").alias("summit"))
    climbed = climbed.join(above, ["tree", "run"])
    return climbed.select(*nodes.columns, F.concat("path", "above").alias("path"), F.col("summit").alias("top"))


def manifest(rows: DataFrame, group: str, order: str, leaf: Column, fanout: int = 2, **kept: Column) -> DataFrame:
    """One row per row of ``rows``: ``order``, its leaf, the subroot of its group, the root of all groups,
    and its ``path``, which holds for every level from the leaf to the root the digests of the siblings
    before and after. ``kept`` adds columns that are worked out from the row.

    Leaves of a group ascend by ``order`` (null first), rows that tie by their digests; groups ascend
    bytewise, null first. A single node at the end of a level is hashed alone; a tree of one leaf is that
    leaf. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    leaves = rows.select(F.col(group).cast("string").alias("group"), F.col(order).alias("key"), leaf.alias("node"), F.struct(F.lit(0), *[c.alias(n) for n, c in kept.items()]).alias("kept"))
    leaves = stored(leaves, "leaves")  # texts are read and hashed once, and never shuffled
    leaves = numbered(leaves, "group", "key", "node")
    groups = stored(leaves.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size")), "groups")
    trees = numbered(groups, "group").withColumnRenamed("place", "tree")
    placed = leaves.withColumnRenamed("group", "of").join(trees, F.col("of").eqNullSafe(F.col("group")))
    placed = placed.select("tree", (F.col("place") - F.col("first")).alias("place"), "size", "node", "key", "kept")
    count, widest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    lower = climb(placed, widest, fanout)
    tops = lower.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), F.col("top").alias("node"))
    upper = climb(stored(tops, "subroots"), count, fanout)
    upper = upper.select(F.col("place").alias("tree"), F.col("path").alias("above"), F.col("top").alias("root"))
    return lower.join(upper, "tree").select(
        F.col("key").alias(order), F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("path", "above").alias("path"), *[F.col(f"kept.{n}") for n in kept],
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf upwards, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)
