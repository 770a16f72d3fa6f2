"""Word tokens and 5-word shingles of whole texts, hashed in batches with numpy.

Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``, after lower-casing A-Z only.
The same bytes always give the same 64-bit hash, on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BATCH_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The start position and the 64-bit hash of every word of a buffer."""
    data = np.frombuffer(buffer + b" ", np.uint8)
    space = _SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(space & ~before)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), dtype=np.uint64)))
    raw = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    return starts, mix(raw + (ends - starts).astype(np.uint64))


def _batches(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        batch.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(batch[-1]) + 1
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def text_blocks(texts: Iterable[str | None], characters: int = 1 << 21) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists that end once they hold ``characters``: a bound on a task's memory, up to one text."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def text_slices(texts: pa.Array | pa.ChunkedArray, starts: np.ndarray | None = None, size: int = 1 << 21) -> list[tuple[int, int]]:
    """First and last row (exclusive) of slices that begin in every ``size`` bytes of ``texts``: a bound on a task's memory.

    With ``starts``, the rows where groups begin, no group is split.
    """
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    starts = np.arange(len(texts)) if starts is None else starts
    before = (np.cumsum(lengths) - lengths)[starts]
    first = starts[np.flatnonzero(np.diff(before // size, prepend=-1))].tolist()
    return list(zip(first, [*first[1:], len(texts)]))


def shingle_sets(texts: Iterable[str | None], width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, in ascending order.

    A text with fewer than ``width`` words is one shingle, its whole word sequence; a text
    without words (or null) gives an empty set.
    """
    for batch in _batches(texts):
        starts, words = word_hashes(b" ".join(batch))
        lengths = np.array([len(b) + 1 for b in batch])
        bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
        n = len(words)
        rolled = np.zeros(max(0, n - width + 1), np.uint64)
        for k in range(width):
            rolled = rolled * np.uint64(_BASE) + words[k:k + len(rolled)]
        rolled = mix(rolled)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= width:
                yield np.unique(rolled[first:last - width + 1])
            elif last > first:
                whole = np.uint64(last - first)
                for w in words[first:last]:
                    whole = mix(np.atleast_1d(whole) * np.uint64(_BASE) + w)[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
