"""Prefix trie of conversations: which beginnings they share, and what sharing them would save.

A turn is known by a 16-byte id, and a conversation by the ids of its turns in a row, so that byte order
is the order of the trie. Distinct conversations are dealt to tasks by ranges of that order. Each task
builds an adaptive radix tree of its range and reports a node at every whole turn. Only nodes on the
border of a range can go on in the next one; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.llm.radix_tree import RadixTree
from hoopline.llm.staging import stored

#: Bytes of a turn's id: a digest of role and text, then the text's length in bytes.
DIGEST, WIDTH = 12, 16
#: Turns of distinct conversations in one range.
RANGE_TURNS = 400_000
#: conv_ids whose list is written in one row.
LISTED = 4096
#: Border keys: the last conversation before a range and the first one behind it.
BEFORE, BEHIND = 1, 2

NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, node binary, parent binary"
)


def turn_id(role: Column, text: Column) -> Column:
    """Hex digits of the id by which equal turns are known."""
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * DIGEST), F.lpad(F.hex(F.octet_length(text)), 2 * (WIDTH - DIGEST), "0"))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and key of every conversation: the ids of its turns, in ascending order of turn (null first)."""
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    said = F.struct(F.col("turn").cast("bigint").alias("turn"), turn_id(plain("role"), plain("text")).alias("id"))
    rows = turns.select(F.col("conv_id").cast("bigint"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint"), F.lit(None).alias("said")))
    talks = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    return talks.select("conv_id", F.unhex(F.array_join("said.id", "")).alias("key"))


def prefixes(key: bytes | None) -> list[bytes]:
    """Digests that name the trie's nodes on the way to ``key``, from the root."""
    seen, names = hashlib.sha256(), [b""]
    for at in range(0, len(key or b""), WIDTH):
        seen.update(key[at : at + WIDTH])
        names.append(seen.digest())
    return names


def node_rows(tree: RadixTree, before: bytes | None, behind: bytes | None) -> list[tuple]:
    """The nodes of a range, as rows of ``NODES``; ``node`` and ``parent`` name those on a border.

    The tree also holds the two border keys, without members. A node that is also on the way to the key
    before the range was counted there, as a child and for its own text.
    """
    parent, depth, size, count, first, border, ends = [-1], [0], [0], [0], [None], [0], [None]
    todo = [(tree.root, b"", 0)]
    while todo:
        node, open_turn, at = todo.pop()
        path = open_turn + node.skipped
        whole = len(path) - len(path) % WIDTH
        for end in range(WIDTH, whole + 1, WIDTH):
            for column, value in zip((parent, depth, size), (at, depth[at] + 1, int.from_bytes(path[end - WIDTH + DIGEST : end]))):
                column.append(value)
            at = len(parent) - 1
            for column, value in zip((count, first, border, ends), (0, None, 0, None)):
                column.append(value)
        if node.value:
            count[at], first[at], ends[at], border[at] = node.value
        todo.extend((kid, path[whole:], at) for kid in node.children())
    n = len(parent)
    inner, children, leaves, saved = [False] * n, [0] * n, [0] * n, [0] * n
    for i in range(n - 1, -1, -1):  # children stand behind their parents
        new = count[i] > 0 and not border[i] & BEFORE
        leaves[i] += count[i] > 0 and not inner[i]
        saved[i] += (count[i] - new) * size[i]
        up = parent[i]
        if up >= 0:
            inner[up] = True
            children[up] += new
            for column in (count, leaves, saved, border):
                column[up] = column[up] | column[i] if column is border else column[up] + column[i]
            if first[i] is not None and (first[up] is None or first[i] < first[up]):
                first[up] = first[i]
    names = {BEFORE: prefixes(before), BEHIND: prefixes(behind)}
    # the root is on every border, even where no range lies beside this one
    named = lambda i: b"" if i == 0 else names[border[i] & BEFORE or BEHIND][depth[i]] if border[i] else None
    rows = []
    for i in range(n):
        if count[i]:
            up = parent[i]
            above = named(up) if i else None
            known = first[up] if i and above is None else None
            rows.append((first[i], depth[i], known, count[i], children[i], leaves[i], saved[i], ends[i], named(i), above))
    return rows


def range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the tree of each range from rows in the order of range, key and list, and yield its nodes."""
    schema = pa.schema([(c.split()[0], {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in NODES.split(", ")])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    part = key = seen = tree = None
    total, least, borders = 0, None, {}

    def finish_key() -> None:
        if seen is not None:
            tree.insert(key, (total, least, seen.hexdigest(), 0))

    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part or row["key"] != key or row["border"]:
                finish_key()
                seen = None
            if row["part"] != part:
                if tree:
                    yield batch_of(node_rows(tree, borders.get(BEFORE), borders.get(BEHIND)))
                part, tree, borders = row["part"], RadixTree(), {}
            key = row["key"]
            if row["border"]:
                borders[row["border"]] = key
                tree.insert(key, (0, None, None, row["border"]))
            elif seen is None:
                seen, total, least = hashlib.sha256(row["listed"].encode()), row["n"], row["first"]
            else:
                seen.update(f",{row['listed']}".encode())
                total += row["n"]
    finish_key()
    if tree:
        yield batch_of(node_rows(tree, borders.get(BEFORE), borders.get(BEHIND)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, which is a distinct beginning of conversations, down from the empty one.

    conv_id is the smallest member, a conversation that begins so; depth the number of turns;
    parent_conv_id the parent's conv_id (null at the root); n_convs the members; n_children the children;
    n_leaves the childless nodes of its subtree. saved_tokens adds up, over its subtree, the UTF-8 bytes of
    each node's last text once for every member but one. ends_sha256 is the digest of the conv_ids that end
    here, ascending and joined by commas.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids, without turns.
    Turns ascend by turn, null first; turns that share a number are ordered by their digests, and repeated
    rows are repeated turns. A null role or text is empty; rows without a conv_id take no part. An empty
    table gives no rows; other columns are ignored.
    """
    keys = stored(conversation_keys(turns, conversations), "conversations")
    lists = keys.groupBy("key", F.floor(F.col("conv_id") / LISTED).alias("list"))
    lists = lists.agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    lists = lists.select("key", "list", F.array_join(F.col("ids").cast("array<string>"), ",").alias("listed"), F.size("ids").cast("bigint").alias("n"), F.col("ids")[0].alias("first"))
    size = keys.agg(F.coalesce(F.sum(F.octet_length("key") / WIDTH + 1), F.lit(0))).first()[0]
    ranged = lists.repartitionByRange(int(size // RANGE_TURNS) + 1, "key").withColumn("part", F.spark_partition_id())
    ranged = stored(ranged.withColumn("border", F.lit(0)), "ranges")

    ends = ranged.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))  # one row per range
    order = Window.orderBy("part")
    border = lambda key, side: F.struct(key.alias("key"), F.lit(side).alias("border"))
    beside = F.array(border(F.lag("high").over(order), BEFORE), border(F.lead("low").over(order), BEHIND))
    borders = ends.select("part", beside.alias("beside")).select("part", F.inline("beside")).where("key is not null")
    rows = ranged.unionByName(borders, allowMissingColumns=True)
    rows = rows.repartition("part").sortWithinPartitions("part", "key", "list")
    nodes = stored(rows.mapInArrow(range_nodes, NODES), "nodes")

    add = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *add, F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent"),
    )
    shared = stored(shared, "border-nodes")
    columns = [c for c in nodes.columns if c not in ("node", "parent")]
    inside = nodes.where("node is null")
    below = inside.where("parent is not null").drop("parent_conv_id", "node").unionByName(shared.drop("node").where("parent is not null"))
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    root = shared.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    found = inside.where("parent is null").select(columns).unionByName(below.join(above, "parent").select(columns)).unionByName(root.select(columns))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
