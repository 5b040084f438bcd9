"""Banded sequence alignment using the bit-parallel recurrence of Crochemore et al. (2001)."""

from __future__ import annotations

import numpy as np

_BLOCK_ROWS = 512


def aligned_length(first: np.ndarray, second: np.ndarray, needed: int) -> int:
    """Return the longest common subsequence (LCS) length, or a lower bound if below ``needed``.

    An alignment with ``needed`` matches has few enough gaps that it stays in a band around the
    diagonal. Each row of the dynamic programming table is a bit vector over the band's columns,
    with a zero wherever the LCS length increases. The band advances once per block of rows.
    """
    lower_width = len(first) - needed
    upper_width = len(second) - needed
    if min(lower_width, upper_width) < 0:
        return 0
    band_start = match_count = delta_bits = 0
    for block_start in range(0, len(first), _BLOCK_ROWS):
        block = first[block_start : block_start + _BLOCK_ROWS]
        shift = max(block_start - lower_width, 0) - band_start
        match_count += (delta_bits & ((1 << shift) - 1)).bit_count()
        band_start += shift
        band = second[band_start : block_start + len(block) + upper_width]
        band_mask = (1 << len(band)) - 1
        row = band_mask ^ (delta_bits >> shift)
        for mask in _match_masks(block, band):
            matches = row & mask
            row = ((row + matches) | (row - matches)) & band_mask
        delta_bits = row ^ band_mask
    return match_count + delta_bits.bit_count()


def _match_masks(block: np.ndarray, band: np.ndarray) -> list[int]:
    """Return a bitmask for each symbol in ``block``, marking its positions in ``band``."""
    symbols, inverse = np.unique(block, return_inverse=True)
    symbol_indices = np.searchsorted(symbols, band).clip(max=len(symbols) - 1)
    columns = np.flatnonzero(symbols[symbol_indices] == band)
    width = len(band) // 8 + 1
    bits = np.zeros(len(symbols) * width, np.uint8)
    np.add.at(
        bits,
        symbol_indices[columns] * width + columns // 8,
        (1 << columns % 8).astype(np.uint8),
    )
    packed = bits.tobytes()
    masks = [
        int.from_bytes(packed[i : i + width], "little")
        for i in range(0, len(bits), width)
    ]
    return [masks[index] for index in inverse.tolist()]
