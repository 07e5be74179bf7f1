"""Word and word-window hashes over numpy arrays.

A sequence x0, x1, ... is hashed as the sum of table(xi) * BASE^i modulo 2^64.  With prefix sums and
the inverse powers, the hash of any slice takes one subtraction and one multiplication, so all
windows of a text cost a few array operations, whatever their length.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=U) * U(2) + U(1)
#: Words hashed at once.
SLICE = 1 << 17

_powers = [np.ones(1, U), np.ones(1, U)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i for i below ``n``; kept, and doubled when too short."""
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, base, U)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection for each salt)."""
    h = h + U(salt * 0x632BE59BD9B4E019 + 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


def slices(x: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of x[start:end] for each pair, unmixed."""
    power, inverse = powers(len(x) + 1)
    sums = np.zeros(len(x) + 1, U)
    np.cumsum(x * power[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word; words hold no space."""
    out = [np.zeros(0, U)]
    for at in range(0, len(words), SLICE):
        text = np.frombuffer(b" ".join(words[at : at + SLICE]) + b" ", np.uint8)
        ends = np.flatnonzero(text == 32)
        starts = np.append(0, ends[:-1] + 1)
        out.append(mixed(slices(BYTES[text], starts, ends)))
    return np.concatenate(out)


def window_hashes(words: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` words, by start; empty if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, U)
    at = np.arange(n)
    return mixed(slices(mixed(words, salt) if salt else words, at, at + size), size + 1000 * salt)


def found(sorted_values: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Index of each x in the sorted values, or -1."""
    if not len(sorted_values):
        return np.full(len(x), -1)
    at = np.minimum(np.searchsorted(sorted_values, x), len(sorted_values) - 1)
    return np.where(sorted_values[at] == x, at, -1)
