"""A fixed-size blocked Bloom filter over 64-bit hashes, built in Spark and probed in NumPy.

All bits for a key are in one 64-bit cell, so building takes one aggregation and a probe one load.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 6-bit field at each offset of a key selects a bit to set. The higher bits select the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12, 18), 24


def build_bloom_filter(keys: DataFrame, column: str, n_bytes: int) -> np.ndarray:
    """Build a Bloom filter from the well-mixed hashes in ``column`` and return its cells.

    The size is ``n_bytes`` regardless of the number of keys. At two bytes per key, the false
    positive rate is about 1 in 200.
    """
    cells = np.zeros(max(n_bytes // 8, 1), np.uint64)
    cell_idx = F.shiftrightunsigned(column, _CELL_SHIFT) % len(cells)
    mask_sql = " | ".join(
        f"shiftleft(1L, int({column} >> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    cell_masks = keys.groupBy(cell_idx).agg(F.bit_or(F.expr(mask_sql))).toArrow()
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy().view(np.uint64)
    return cells


def maybe_among(keys: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indexes of the ``keys`` that match a filter from `build_bloom_filter`.

    False positives are possible, but false negatives are not.
    """
    masks = reduce(np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BIT_SHIFTS))
    return np.flatnonzero(cells[(keys >> _CELL_SHIFT) % len(cells)] & masks == masks)
