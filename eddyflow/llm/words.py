"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eddyflow.llm.tables import BLANKS

IS_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))
#: Lower case for A-Z, all other bytes as they are, and one more so that none is zero.
LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse


def texts_in_slices(column: pa.Array, most_bytes: int = 2_000_000) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of rows with at most so many bytes of text, or one longer text alone.

    Gives the rows, their bytes and where each text starts, with the end as the last.
    Null texts are empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_edges(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = IS_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; a word never reaches into the next text.

    ``blank`` says for each byte value whether it separates words.
    """
    inside = ~blank[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    texts = offsets[:-1][offsets[1:] > offsets[:-1]]
    ends = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    first[texts], last[ends] = inside[texts], inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


_kept_powers: dict[int, np.ndarray] = {}


def _powers(base: int, size: int, most_kept: int = 2_000_000) -> np.ndarray:
    """The first ``size`` powers of ``base``; up to ``most_kept`` of them are computed once."""
    powers = _kept_powers.get(base, np.zeros(0, np.uint64))
    if len(powers) < size:
        factors = np.full(max(size, min(2 * size, most_kept)), base, np.uint64)
        factors[0] = 1
        powers = np.cumprod(factors)
        if size <= most_kept:
            _kept_powers[base] = powers
    return powers[:size]


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = IS_BLANK
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word with A-Z in lower case, and each text's number of words.

    The hash is a polynomial in ``BASE``: one running sum over all bytes gives every word's.
    """
    starts, ends = word_edges(data, offsets, blank)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LOWERED[data] * _powers(BASE, len(data)), out=total[1:])
    hashes = (total[ends] - total[starts]) * _powers(pow(BASE, -1, 2**64), len(data))[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64), np.diff(np.searchsorted(starts, offsets))
