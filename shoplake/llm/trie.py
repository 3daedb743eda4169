"""A Patricia trie that tracks the occurrence count and minimum identifier of each distinct byte string."""

from collections.abc import Iterator
from typing import Any

import numpy as np


class _Node:
    __slots__ = ("children", "count", "edge", "least")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, _Node] = {}
        self.count = 0
        self.least = None


class PatriciaTrie:
    """A radix trie that compresses single-child chains into one edge. Keys are compared in full."""

    def __init__(self):
        self._root = _Node(b"")

    def insert(self, key: bytes, identifier: Any, count: int = 1) -> None:
        """Add ``count`` occurrences of ``key`` whose minimum identifier is ``identifier``."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
            elif not key.startswith(child.edge, depth):
                child = _split_edge(
                    child, _common_prefix_length(child.edge, key[depth:])
                )
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.edge)
        node.least = min(node.least, identifier) if node.count else identifier
        node.count += count

    def terminals(self) -> Iterator[tuple[Any, int]]:
        """Yield the minimum identifier and count of each distinct key, in lexicographic key order."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            if node.count:
                yield node.least, node.count
            stack.extend(
                node.children[byte] for byte in sorted(node.children, reverse=True)
            )


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    mismatches = np.frombuffer(a, np.uint8, length) != np.frombuffer(
        b, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length


def _split_edge(node: _Node, length: int) -> _Node:
    """Split a node's edge after ``length`` bytes and return the new parent node."""
    parent = _Node(node.edge[:length])
    node.edge = node.edge[length:]
    parent.children[node.edge[0]] = node
    return parent
