"""Vectorised BagMinHash signatures for multisets (Ertl, "BagMinHash", KDD 2018).

Weights are discretised into unit levels. Each level of each element has a rate-1 Poisson process
whose points are assigned to random slots. A slot keeps its earliest point among the levels covered
by the bag's weights. Two bags collide in a slot if that point lies on a level they share, so the
collision probability is exactly their weighted Jaccard similarity.

Sampling is hierarchical: the level ranges 1, 2, 3-4, 5-8, ... each use a single process, and each
point is then assigned to a level in its range. A process stops as soon as its time exceeds the
bag's largest slot value. The cost is therefore logarithmic in the weight, and does not scale with
elements x slots.
"""

import numpy as np

from heatledger.llm.words import combine_hashes, expand_counts, mix64


def compute_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    n_slots: int,
) -> np.ndarray:
    """Return the earliest arrival time for each bag and slot, or infinity for an empty bag.

    The input arrays list each bag's distinct 64-bit elements and their positive integer weights.
    """
    row_idx, exponent = expand_counts(np.ceil(np.log2(weights)).astype(np.int64) + 1)
    levels_below = (1 << exponent) >> 1
    n_levels = (1 << exponent) - levels_below
    n_covered = weights[row_idx] - levels_below
    bag_ids = bag_ids[row_idx]
    seeds = combine_hashes(elements[row_idx], exponent)
    last_times = np.zeros(len(row_idx))

    signatures = np.full(n_bags * n_slots, np.inf)
    n_drawn = 0
    while len(bag_ids):
        # Small bags have few processes, each needing many points, so grow the batch size as we go.
        draw_idx = n_drawn + np.arange(n_drawn // 4 + 1)
        n_drawn += len(draw_idx)
        bits = combine_hashes(seeds, draw_idx[:, None])
        gaps = -np.log(((bits >> 11) + 1) * 2.0**-53) / n_levels
        times = last_times + gaps.cumsum(axis=0)
        bits = mix64(bits)
        level = (bits >> 32).view(np.int64) & (n_levels - 1)
        slot = (bits & 0xFFFFFFFF).view(np.int64) * n_slots >> 32
        valid_times = np.where(level < n_covered, times, np.inf)
        np.minimum.at(
            signatures, (bag_ids * n_slots + slot).ravel(), valid_times.ravel()
        )

        active = np.flatnonzero(
            times[-1] < signatures.reshape(-1, n_slots).max(axis=1)[bag_ids]
        )
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        last_times = times[-1, active]
        n_levels = n_levels[active]
        n_covered = n_covered[active]
    return signatures.reshape(-1, n_slots)
