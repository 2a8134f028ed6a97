"""The prefix trie against one built from tuples; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from hoopline.llm import conversation_trie as trie
from hoopline.llm.radix_tree import RadixTree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string, depth int"


def expected(rows: list[tuple], silent: list[int]) -> list[tuple]:
    talks: dict[int, list] = {c: [] for c in silent}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in talks.items():
        said = tuple(t[2:] for t in sorted(turns))
        ends[said].append(conv_id)
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
    children = {n: [k for k in members if len(k) == len(n) + 1 and k[: len(n)] == n] for n in members}

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    return [
        (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), sum(not children[n] for n in below(node)),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    ]


@pytest.mark.parametrize("range_turns", [1_000_000, 40, 5])
def test_trie_equals_one_built_from_tuples(spark, monkeypatch, range_turns):
    monkeypatch.setattr(trie, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(trie, "LISTED", 7)
    pick = random.Random(4)
    rows = []
    for conv_id in range(60):  # many begin alike, some are equal, some go on where others end
        rows += [(conv_id, turn, pick.choice(["user", None]), pick.choice(["hi", "é", None])) for turn in range(pick.randint(1, 5))]
    rows += [(conv_id, turn, "user", f"{turn}") for conv_id in range(100, 140) for turn in range(3)]
    rows += [(200, turn, "user", f"{turn}") for turn in range(300)] + [(201, None, "user", "0"), (201, 1, "user", "1"), (None, 1, "user", "lost")]
    rows += [(202, 1, "user", "twice")] * 2
    turns = spark.createDataFrame([(*row, "k", 9) for row in rows], SCHEMA)
    silent = spark.createDataFrame([(3,), (900,), (901,)], "conv_id bigint")
    found = trie.prefix_trie(turns, silent).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows, [3, 900, 901])))


def test_no_turns_give_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_radix_tree_keeps_every_key():
    pick = random.Random(6)
    keys = {bytes(pick.choices(range(256), k=pick.randint(0, 3))) for _ in range(4000)}
    keys |= {b"a long chain" + bytes([i]) for i in range(60)} | {b"a long"}
    tree = RadixTree()
    for key in pick.sample(sorted(keys), len(keys)):
        tree.insert(key, key)
    found, todo = set(), [(tree.root, b"")]
    while todo:
        node, path = todo.pop()
        path += node.skipped
        if node.value is not None:
            assert node.value == path
            found.add(path)
        todo += [(kid, path) for kid in node.children()]
    assert found == keys
