"""An adaptive radix tree over byte keys.

An inner node starts small and grows with its children: up to 16 are found in a sorted run of bytes, up
to 48 through an index of 256 bytes, more in a slot for every byte. Chains without a branch are kept as
one node with the bytes they skip.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

SMALL, MEDIUM = 16, 48


class Node:
    """``skipped`` bytes, the ``value`` of the key that ends behind them (None if none does), and children."""

    __slots__ = ("skipped", "value", "index", "kids")

    def __init__(self, skipped: bytes, value: object = None):
        self.skipped, self.value = skipped, value
        self.index, self.kids = bytearray(), []

    def slot(self, byte: int) -> int:
        """Where the child for ``byte`` stands among the children, or -1."""
        if len(self.kids) <= SMALL:
            return self.index.find(byte)
        if len(self.kids) <= MEDIUM:
            return self.index[byte] - 1
        return byte if self.kids[byte] else -1

    def add(self, byte: int, kid: Node) -> None:
        """Add a child for a new byte, changing the layout when it is full."""
        count = len(self.kids)
        if count < SMALL:
            self.index.append(byte)
        elif count == SMALL:
            places = bytearray(256)
            for place, old in enumerate(self.index):
                places[old] = place + 1
            places[byte] = count + 1
            self.index = places
        elif count < MEDIUM:
            self.index[byte] = count + 1
        else:
            if count == MEDIUM:
                self.kids = [self.kids[p - 1] if p else None for p in self.index]
                self.index = None
            self.kids[byte] = kid
            return
        self.kids.append(kid)

    def children(self) -> Iterator[Node]:
        return filter(None, self.kids)


class RadixTree:
    """Keys and their values. Keys may begin with one another."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        node, at = self.root, 0
        while True:
            rest = key[at : at + len(node.skipped)]
            if rest != node.skipped:  # the chain branches, or ends, within what was skipped
                same = len(commonprefix([rest, node.skipped]))
                lower = Node(node.skipped[same:], node.value)
                lower.index, lower.kids = node.index, node.kids
                node.skipped, node.value, node.index, node.kids = node.skipped[:same], None, bytearray(), []
                node.add(lower.skipped[0], lower)
            at += len(node.skipped)
            if at == len(key):
                node.value = value
                return
            slot = node.slot(key[at])
            if slot < 0:
                node.add(key[at], Node(key[at:], value))
                return
            node = node.kids[slot]
