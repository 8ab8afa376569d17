"""Hilbert curve sort keys (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np

# The curve passes through 2 ** LEVELS cells along each axis.
LEVELS = 8


def hilbert_keys(cells: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Return the Hilbert index, as big-endian bytes, of each row of coordinates below `2 ** levels`."""
    axes = np.array(cells.T, np.uint8, order="C")
    # From coarse to fine, reflect and swap the lower bits to match their cell's orientation.
    for level in range(levels - 1, 0, -1):
        low_mask = np.uint8(2**level - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(levels))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
