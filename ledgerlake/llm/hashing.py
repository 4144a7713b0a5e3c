"""Hashes of every piece of a text at once, the same on every machine."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=1)
def _hashing() -> tuple[np.ndarray, int, int]:
    """A random number for each byte, an odd base and its inverse modulo 2**64."""
    rng = np.random.default_rng(20)
    base = int(rng.integers(1 << 62)) * 2 + 1
    return rng.integers(1, 1 << 63, 256).astype(np.uint64), base, pow(base, -1, 1 << 64)


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, count: int) -> np.ndarray:
    return _power_table(base, max(1 << 17, 1 << count.bit_length()))[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def byte_sums(text: np.ndarray) -> np.ndarray:
    """Running sums of a text's bytes: ``(sums[b] - sums[a]) * inverse_powers(n)[a]`` tells the content of a piece."""
    table, base, _ = _hashing()
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(table[text] * _powers(base, len(text)), out=sums[1:])
    return sums


def inverse_powers(count: int) -> np.ndarray:
    return _powers(_hashing()[2], count)


def changes(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it, and at the first one."""
    out = np.ones(len(values), bool)
    out[1:] = values[1:] != values[:-1]
    return out
