"""Words of many texts at once, as numpy arrays over an Arrow column's own bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Separators of words: white space only, or everything in ASCII but letters and digits.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Random numbers that stand for bytes in hashes; in CASELESS, A to Z have those of a to z.
LETTERS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
CASELESS = np.concatenate((LETTERS[:65], LETTERS[97:123], LETTERS[91:]))


class Words(NamedTuple):
    """Words in order: 64-bit hashes, byte ranges in ``data``, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def text_slices(column: pa.Array, most_bytes: int = 1 << 18) -> Iterator[pa.Array]:
    """Cut a binary column into runs of texts of about ``most_bytes`` in all; a longer text stands alone."""
    offsets = _offsets(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        yield column.slice(start, end - start)
        start = end


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without NULLs, and where each text begins, with the end of the last."""
    offsets = _offsets(column)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def _power_table(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of an odd number modulo 2**64."""
    return _power_table(base, max(1 << 20, 1 << count.bit_length()))[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finishing steps of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def split_words(column: pa.Array, separators: np.ndarray = SPACES, letters: np.ndarray = LETTERS) -> Words:
    """Split the texts of a binary column without NULLs.

    A word's hash is a polynomial of its bytes modulo 2**64, taken from running
    sums, so no step looks at single words.
    """
    data, offsets = text_bytes(column)
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)
