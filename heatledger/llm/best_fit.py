"""Best-fit-decreasing bin packing of a bounded list of sizes."""

import bisect
import random
from collections.abc import Sequence

import numpy as np

_Key = tuple[int, int]


class _TreapNode:
    """A node in a treap, a binary search tree balanced by random heap priorities."""

    def __init__(self, key: _Key, priority: float):
        self.key, self.priority = key, priority
        self.left = self.right = None


def _split(
    tree: _TreapNode | None, key: _Key
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap in two: the keys less than ``key``, and the remaining keys."""
    if tree is None:
        return None, None
    if tree.key < key:
        tree.right, high = _split(tree.right, key)
        return tree, high
    low, tree.left = _split(tree.left, key)
    return low, tree


def _merge_treaps(low: _TreapNode | None, high: _TreapNode | None) -> _TreapNode | None:
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.right = _merge_treaps(low.right, high)
        return low
    high.left = _merge_treaps(low, high.left)
    return high


def _pop_min(tree: _TreapNode) -> tuple[_Key, _TreapNode | None]:
    if tree.left is None:
        return tree.key, tree.right
    min_key, tree.left = _pop_min(tree.left)
    return min_key, tree


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return each item's zero-based bin, placing items largest first in the fullest bin that fits.

    Ties go to the earlier item and the earlier bin. An item larger than ``capacity`` gets its
    own bin.
    """
    rng = random.Random(0)
    bins = [0] * len(sizes)
    n_bins = 0
    free_space_tree = None
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        too_full, candidates = _split(free_space_tree, (sizes[item], 0))
        if candidates:
            (free_space, bins[item]), candidates = _pop_min(candidates)
        else:
            free_space, bins[item], n_bins = capacity, n_bins, n_bins + 1
        key = (free_space - sizes[item], bins[item])
        low, high = _split(_merge_treaps(too_full, candidates), key)
        free_space_tree = _merge_treaps(
            _merge_treaps(low, _TreapNode(key, rng.random())), high
        )
    return bins


def pack_into_bins(sizes: Sequence[int], n_bins: int) -> list[int]:
    """Pack items into ``n_bins`` balanced bins and return each item's bin.

    Binary search finds a capacity at which `best_fit_decreasing` just fits in ``n_bins``. This
    leaves all free space in the last bins, so items are then moved to the least-loaded bin while
    that improves the balance. No bin ends up exceeding another by more than its own smallest item.
    """

    def is_feasible(capacity: int) -> bool:
        return max(best_fit_decreasing(sizes, capacity), default=0) < n_bins

    capacity = bisect.bisect_left(range(sum(sizes)), True, key=is_feasible)
    bins, sizes = np.array(best_fit_decreasing(sizes, capacity), int), np.array(sizes)
    while True:
        loads = np.bincount(bins, sizes, n_bins)
        gains = sizes * (loads[bins] - loads.min() - sizes)
        if not np.any(gains > 0):
            return bins.tolist()
        bins[gains.argmax()] = loads.argmin()
