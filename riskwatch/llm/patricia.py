"""A compressed radix (Patricia) trie that tracks the smallest id and row count per byte string."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Approximate Python memory overhead per node, excluding its label.
_NODE_BYTES = 300

Entry = tuple[bytes, int | None, int]


@dataclass
class _Node:
    """A trie node with its incoming edge label. ``rows`` counts the strings that end here."""

    label: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    owner: int | None = None
    rows: int = 0


class DedupTrie:
    """Maps each distinct byte string to its smallest id and row count."""

    def __init__(self) -> None:
        self.size = 0
        self._root = _Node(b"")
        self._subtree_sizes: Counter[int] = Counter()

    def insert(self, key: bytes, owner_id: int | None, row_count: int) -> None:
        """Add ``row_count`` occurrences of ``key``, keeping the smallest non-null ``owner_id``."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self._grow(key[0], len(child.label))
            elif not key.startswith(child.label, depth):
                child = _split(
                    child, _common_prefix_length(child.label, memoryview(key)[depth:])
                )
                self._grow(key[0], 0)
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        node.rows += row_count
        if node.owner is None or (owner_id is not None and owner_id < node.owner):
            node.owner = owner_id

    def spill(self, target_size: int) -> Iterator[Entry]:
        """Evict the largest subtrees and yield their entries until the trie fits ``target_size``."""
        for first_byte, size in self._subtree_sizes.most_common():
            if self.size <= target_size:
                break
            self.size -= size
            del self._subtree_sizes[first_byte]
            yield from _iter_entries(self._root.children.pop(first_byte))

    def entries(self) -> Iterator[Entry]:
        """Iterate over the keys still in the trie, each with its smallest id and row count."""
        return _iter_entries(self._root)

    def _grow(self, first_byte: int, label_bytes: int) -> None:
        self.size += _NODE_BYTES + label_bytes
        self._subtree_sizes[first_byte] += _NODE_BYTES + label_bytes


def _common_prefix_length(label: bytes, suffix: memoryview) -> int:
    length = min(len(label), len(suffix))
    is_mismatch = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        suffix, np.uint8, length
    )
    first_mismatch = int(is_mismatch.argmax())
    return first_mismatch if is_mismatch[first_mismatch] else length


def _split(node: _Node, prefix_length: int) -> _Node:
    """Split the edge into ``node`` after ``prefix_length`` bytes and return the new parent."""
    parent = _Node(node.label[:prefix_length], {node.label[prefix_length]: node})
    node.label = node.label[prefix_length:]
    return parent


def _iter_entries(root: _Node) -> Iterator[Entry]:
    stack = [(b"", root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.rows:
            yield key, node.owner, node.rows
        stack.extend((key, child) for child in node.children.values())
