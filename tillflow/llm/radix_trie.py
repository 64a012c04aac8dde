"""A compressed radix (Patricia) trie of byte strings, with ownership metadata stored on terminal nodes."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np

# Approximate memory overhead per new key, in bytes: a leaf node, a branch node and a metadata record.
KEY_OVERHEAD = 600


class KeyMetadata:
    """A key's smallest inserted id (`owner`), its total row count, and the holders that inserted it."""

    __slots__ = ("holders", "owner", "rows")

    def __init__(self, owner: int):
        self.holders = array("q")
        self.owner = owner
        self.rows = 0


class Node:
    __slots__ = ("children", "edge", "ownership")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, Node] = {}
        self.ownership: KeyMetadata | None = None


class RadixTrie:
    """A trie whose edges store all bytes between branch nodes, so keys are matched on their full content."""

    def __init__(self):
        self._root = Node(b"")
        self.bytes_since_spill = 0

    def insert(self, key: bytes, identifier: int, holder: int, rows: int = 1) -> None:
        node = self._node_for(key)
        if node.ownership is None:
            node.ownership = KeyMetadata(identifier)
            self.bytes_since_spill += len(node.edge) + KEY_OVERHEAD
        metadata = node.ownership
        metadata.holders.append(holder)
        metadata.owner = min(metadata.owner, identifier)
        metadata.rows += rows
        self.bytes_since_spill += metadata.holders.itemsize

    def spill(
        self, sparing: bytes | None = None
    ) -> Iterator[tuple[bytes, KeyMetadata]]:
        """Evict all keys except those with the prefix `sparing`, and return the evicted entries in key order."""
        old_root, new_root = self._root, Node(b"")
        if sparing:
            prefix_node = self._node_for(sparing)
            retained_node = Node(sparing)
            retained_node.children, retained_node.ownership = (
                prefix_node.children,
                prefix_node.ownership,
            )
            prefix_node.children, prefix_node.ownership = {}, None
            new_root.children[sparing[0]] = retained_node
        self._root, self.bytes_since_spill = new_root, 0
        return _drain(old_root)

    def _node_for(self, key: bytes) -> Node:
        """Get or create the node for `key`, splitting an edge or adding a leaf as needed."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = Node(key[depth:])
            elif not key.startswith(child.edge, depth):
                prefix_length = _common_prefix_length(child.edge, key, depth)
                branch = Node(child.edge[:prefix_length])
                child.edge = child.edge[prefix_length:]
                branch.children[child.edge[0]] = child
                child = node.children[key[depth]] = branch
            node, depth = child, depth + len(child.edge)
        return node


def _common_prefix_length(edge: bytes, key: bytes, depth: int) -> int:
    length = min(len(edge), len(key) - depth)
    is_mismatch = np.frombuffer(edge, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, depth
    )
    first_mismatch = int(is_mismatch.argmax())
    return first_mismatch if is_mismatch[first_mismatch] else length


def _drain(root: Node) -> Iterator[tuple[bytes, KeyMetadata]]:
    stack = [(b"", root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.edge
        if node.ownership is not None:
            yield key, node.ownership
        stack += [
            (key, node.children.pop(byte))
            for byte in sorted(node.children, reverse=True)
        ]
