"""A balanced binary search tree for best-fit bin packing."""

from __future__ import annotations

import random
from dataclasses import dataclass


@dataclass(slots=True)
class _Node:
    key: tuple
    priority: float
    left: _Node | None = None
    right: _Node | None = None


class Treap:
    """A sorted collection of keys. Random priorities keep the expected depth logarithmic and do not affect results."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._random = random.Random(0)

    def add(self, key: tuple) -> None:
        """Insert a key."""
        left, right = _split(self._root, key)
        self._root = _merge(_merge(left, _Node(key, self._random.random())), right)

    def greatest(self) -> tuple:
        """Return the maximum key. The tree must not be empty."""
        node = self._root
        while node.right:
            node = node.right
        return node.key

    def pop_at_least(self, key: tuple) -> tuple | None:
        """Remove and return the smallest key greater than or equal to ``key``, or None if there is none."""
        left, right = _split(self._root, key)
        ceiling_key, right = _pop_first(right) if right else (None, None)
        self._root = _merge(left, right)
        return ceiling_key


def _split(node: _Node | None, key: tuple) -> tuple[_Node | None, _Node | None]:
    """Split a subtree into keys less than ``key`` and keys greater than or equal to it."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def _pop_first(node: _Node) -> tuple[tuple, _Node | None]:
    if node.left is None:
        return node.key, node.right
    min_key, node.left = _pop_first(node.left)
    return min_key, node
