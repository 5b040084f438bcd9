"""Vectorized text processing using arrays of code points, words and word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftmill.llm.arrays import (
    RangeHasher,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Small enough for the arrays built from one chunk to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17
_ROW_OVERHEAD_BYTES = 32

# There are no whitespace characters above U+3000.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of roughly ``_CHUNK_BYTES`` each, without splitting individual texts."""
    sizes = pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    chunk_offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // _CHUNK_BYTES)
    return (slice(start, end) for start, end in pairwise(chunk_offsets.tolist()))


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`chunk_slices` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased, newline-terminated texts as a ragged array of code points and offsets."""
    # The dotted capital I is the only letter that lowercases to multiple code points.
    joined = "\n".join([*texts, ""]).replace("\u0130", "i").lower()
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets([len(text) + 1 for text in texts])


def is_space(codes: np.ndarray) -> np.ndarray:
    return _IS_SPACE.take(codes, mode="clip")


class Words:
    """Lowercased, whitespace-delimited words, indexed consecutively across a batch of texts.

    ``bounds`` holds the word offsets of the texts, and ``hash(starts, ends)`` hashes word ranges.
    """

    def __init__(self, texts: Sequence[str]):
        self._codes, self._text_starts = code_points(texts)
        boundaries = np.flatnonzero(np.diff(is_space(self._codes), prepend=True))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.hash = RangeHasher(RangeHasher(self._codes + 1)(self._starts, self._ends))

    def line_bounds(self) -> np.ndarray:
        """Return the boundaries of non-blank lines as word offsets."""
        newlines = np.flatnonzero(self._codes == ord("\n"))
        return np.union1d([0], np.searchsorted(self._starts, newlines))

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles in each word range as a ragged array.

        A range shorter than ``size`` produces a single shingle.
        """
        counts = np.maximum(ends - starts - size + 1, 1)
        shingle_starts = concat_ranges(starts, counts)
        shingle_ends = np.minimum(shingle_starts + size, np.repeat(ends, counts))
        return self.hash(shingle_starts, shingle_ends), lengths_to_offsets(counts)

    def extent(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Convert a text's word range ``[start, end)`` to code point offsets within that text."""
        first_word = self.bounds[text_index]
        text_start = self._text_starts[text_index]
        return int(self._starts[first_word + start] - text_start), int(
            self._ends[first_word + end - 1] - text_start
        )
