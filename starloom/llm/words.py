"""Words of many texts at once, as arrays over their UTF-8 bytes.

A word is a run of anything but ASCII white space. Texts arrive as Arrow strings,
whose bytes lie in one buffer, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts
    bounds: np.ndarray  # where each text begins in them, and the end
    begin: np.ndarray  # of each word
    end: np.ndarray
    first: np.ndarray  # each text's first word, and the number of words


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Parts of a string column of about ``most`` bytes (one text at least), each
    with the row it starts at. Nulls become empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield at, column.slice(at, stop - at)
        at = stop


def return_memory() -> None:
    """Give what this process has freed back to the system. Spark keeps the process for later
    tasks, and it would go on holding the most that it ever used."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Find the words of one slice."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8)[bounds[0]:bounds[-1]] if whole else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~_SPACE[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, inside
    before[bounds] = False  # a text's first byte follows nothing
    after[bounds] = False
    begin = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, bounds, begin, end, np.searchsorted(begin, bounds))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z as a-z if ``lower``."""
    n = len(words.data)
    powers = np.full(n + 1, _BASE, np.uint64)
    inverse = np.full(n + 1, pow(_BASE, -1, 2**64), np.uint64)
    powers[0] = inverse[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(inverse, out=inverse)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER if lower else _BYTES)[words.data] * powers[:n], out=sums[1:])
    return mix((sums[words.end] - sums[words.begin]) * inverse[words.begin])


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables in which no group is cut, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(column, column[-1]))
        if cut or held and held[-1].column(key)[-1].as_py() != column[0]:
            done = [*held, batch.slice(0, cut)]
            yield pa.Table.from_batches(done)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def fixed_binary(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of ``width`` bytes each, from a binary column without nulls."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)
