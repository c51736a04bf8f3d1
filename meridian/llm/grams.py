"""Hashes of many substrings at once, and grouped rows in bounded batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.full((2, max(n, 2 * _powers.shape[1])), [[_BASE], [_INVERSE]], np.uint64)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers[:, :n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class Prefixes:
    """Hashes of any substrings of a byte string, from one pass over it."""

    def __init__(self, data: bytes):
        self.bytes = np.frombuffer(data, np.uint8)
        self.powers, self.inverses = _powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.bytes + np.uint64(1)) * self.powers[:-1], out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, in lower case and
    without punctuation. A shorter text is one run; a text without a word has none."""
    data = f" {(text or '').lower()} ".encode("utf-8", "replace")
    prefixes = Prefixes(data)
    edges = np.flatnonzero(np.diff(_IS_WORD[prefixes.bytes])) + 1
    words = prefixes.hashes(edges[::2], edges[1::2])
    size = min(size, len(words))
    if not size:
        return words
    runs = mix(words[: len(words) - size + 1])  # so that the order of the first two counts
    for i in range(1, size):
        runs = mix(runs + words[i : len(words) - size + 1 + i])
    return np.unique(runs)


def whole_groups(frames: Iterator[pd.DataFrame], key: str, rows: int = 4096) -> Iterator[pd.DataFrame]:
    """Join frames sorted by ``key`` into frames of about ``rows`` rows or more, none
    of which splits a key."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) < rows:
            continue
        joined = pd.concat(held, ignore_index=True)
        last = int((joined[key] != joined[key].iloc[-1]).sum())  # sorted: the last key's rows are the tail
        if last:
            yield joined.iloc[:last].reset_index(drop=True)
        held = [joined.iloc[last:]]
    if held and (joined := pd.concat(held, ignore_index=True)).size:
        yield joined
