"""Words of a text and hashes of words and word runs, vectorised over one text.

A word is a run of bytes other than the six ASCII white-space bytes. Hashes are
polynomials modulo 2**64 over random byte values, read off running sums, so hashing a
text costs a few array passes however long its words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15 | 3, 0xC2B2AE3D27D4EB4F | 3


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base = base
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 4096)
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate(
                    [np.ones(1, np.uint64), np.full(size - 1, b % 2**64, np.uint64)]))
                for b in (self.base, pow(self.base, -1, 2**64)))


_BYTE_POWERS, _WORD_POWERS = Powers(_BYTE_BASE), Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: bytes, fold_case: bool = False) -> np.ndarray:
    """One 64-bit hash per word, in text order; ``fold_case`` ignores the case of A-Z."""
    data = np.frombuffer(text, dtype=np.uint8)
    space = _IS_SPACE.take(data)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(data) and not space[0]:
        edges = np.concatenate([[0], edges])
    if len(edges) % 2:
        edges = np.concatenate([edges, [len(data)]])
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    starts, ends = edges[::2], edges[1::2]
    _BYTE_POWERS.reach(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES).take(data)
    np.cumsum(values * _BYTE_POWERS.up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _BYTE_POWERS.down[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words; empty for shorter texts."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    _WORD_POWERS.reach(len(words))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _WORD_POWERS.up[:len(words)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * _WORD_POWERS.down[:n])


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def utf8_texts(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow string column; None for null."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py()
