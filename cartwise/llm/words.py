"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked through in blocks of about this many bytes, which keeps the
# arrays of a block in the CPU's cache and a task's memory bounded.
BLOCK_BYTES = 1 << 20

_bytes = np.arange(256)
# Words between white space: [^\x20\x09-\x0D]+
SPACED = ~((_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D)))
# Lower-case letters, digits and all characters beyond ASCII
ALPHANUMERIC = ((_bytes >= 0x80) | ((_bytes >= 0x30) & (_bytes <= 0x39))
                | ((_bytes >= 0x61) & (_bytes <= 0x7A)))
LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint8)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_BASE = 0x5851F42D4C957F2D
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """The words of a block of rows: word ``i`` is ``data[start[i]:end[i]]``,
    row ``r`` holds the words ``first[r]`` to ``first[r + 1]`` and the bytes
    ``offset[r]`` to ``offset[r + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offset: np.ndarray
    hash: np.ndarray
    sums: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word; of a shorter one, its own."""
        end = np.minimum(self.start + size, self.end)
        return mix((self.sums[end] - self.sums[self.start]) * _power_table(0)[1][self.start])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that all bits depend on all."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD_2
    return x ^ (x >> np.uint64(32))


_powers: dict[str, np.ndarray] = {}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) < length:
        size = max(length, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2 ** 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def find_words(texts: pa.Array, kind: np.ndarray = SPACED, lower: bool = False) -> Words:
    """All words of ``texts`` (nulls count as empty) with a 64-bit hash each."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = (np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
            if high > low else np.empty(0, np.uint8))
    rows = offsets - low
    if lower:
        data = LOWER[data]
    inside = kind[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = rows[(rows > 0) & (rows < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    hashed = mix((total[end] - total[start]) * down[start])
    return Words(data, start, end, np.searchsorted(start, rows), rows, hashed, total)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    begin, size = 0, 0
    for row, more in enumerate(sizes.tolist()):
        if size + more > limit and row > begin:
            yield begin, row
            begin, size = row, 0
        size += more
    if begin < len(sizes):
        yield begin, len(sizes)


def word_blocks(texts: pa.Array, kind: np.ndarray = SPACED,
                lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """``find_words`` over bounded blocks of rows: (first row, end row, words)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for begin, end in blocks(texts):
        yield begin, end, find_words(texts.slice(begin, end - begin), kind, lower)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, by doubling."""
    def join(left, right, gap):
        n = max(0, min(len(left), len(right) - gap))
        return mix(left[:n] * _ODD + right[gap:gap + n])

    out, covered, power, size = None, 0, hashes, 1
    while True:
        if length & size:
            out = power if out is None else join(out, power, covered)
            covered += size
        if covered == length:
            return out
        power, size = join(power, power, size), size * 2
