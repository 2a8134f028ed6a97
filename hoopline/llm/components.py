"""Connected components of a link table, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and root for every node in ``links`` (a, b: bigint): root is the smallest node reachable.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node known
    to it, until nothing changes. Rounds grow with the logarithm of the longest chain of links; each
    writes its links to the shared folder. Repeated links are allowed; links with a null
    or of a node to itself are ignored.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    pairs = stored(pairs.distinct(), "links")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node")
        moved = small.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = stored(moved.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct(), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("root").alias("node"), "root").distinct()
    return pairs.unionByName(roots)
