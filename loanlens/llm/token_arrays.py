"""Words and word hashes of text columns as flat numpy arrays.

The tokenising operators read whole texts through Arrow.  Splitting and hashing work on
the UTF-8 bytes of many texts at once, so no Python object is made per word.  A word is
a run of bytes other than space and 0x09-0x0D; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """Fixed pseudo-random odd multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


BYTE_VALUES = mix64(FOLD.astype(np.uint64) + np.uint64(1))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def powers_up_to(count: int) -> np.ndarray:
    global _powers
    if len(_powers) < count:
        steps = np.full(max(count, 2 * len(_powers), 4096), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts: (first row, row after the last, bytes, text offsets).

    A null is an empty text.  A block holds ``block_bytes`` at most, or one longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the offsets of each text's words among them.

    ``breaks`` tells for each byte value whether it ends a word.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    space = breaks[data]
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = space[:-1]
    begins[offsets[offsets < len(data)]] = True
    stops = np.ones(len(data), dtype=bool)
    stops[:-1] = begins[1:] | space[1:]
    starts = np.flatnonzero(begins & ~space)
    ends = np.flatnonzero(stops & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, breaks: np.ndarray = IS_SPACE) -> np.ndarray:
    """64-bit hash of each word that begins at ``starts``, the same wherever it stands."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    tail = data[starts[0] :]
    at = starts - starts[0]
    place = np.arange(len(tail)) - np.repeat(at, np.diff(np.append(at, len(tail))))
    values = np.where(breaks, np.uint64(0), BYTE_VALUES)[tail]
    return mix64(np.add.reduceat(values * powers_up_to(int(place.max()) + 1)[place], at))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and the offsets of each text's runs.

    A text of fewer words gives one run, its whole sequence; one without words gives none.
    """
    counts = np.diff(offsets)
    factors = odd_numbers(length, 5)
    total = np.zeros(len(words), dtype=np.uint64)
    for j in range(min(length, len(words))):
        total[: len(words) - j] += words[j:] * factors[j]
    short = np.flatnonzero((counts > 0) & (counts < length))
    total[offsets[short]] = 0
    for j in range(length - 1):
        has = short[counts[short] > j]
        total[offsets[has]] += words[offsets[has] + j] * factors[j]
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    ends = np.cumsum(runs)
    keep = np.arange(int(runs.sum())) + np.repeat(offsets[:-1] - (ends - runs), runs)
    return mix64(total[keep]), np.concatenate([[0], ends])
