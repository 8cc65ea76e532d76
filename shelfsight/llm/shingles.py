"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
_BASE, _NEXT = 0xC2B2AE3D27D4EB4F, np.uint64(0x9FB21C651E98DF25)
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(27))


@lru_cache(maxsize=4)
def _powers_to(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _powers_to(base, 1 << n.bit_length())[:n]


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    Words end at ASCII white space and A-Z count as lower case.  A shorter text with any words has
    its whole sequence as its one shingle.  Hashes have 64 bits.
    """
    joined = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    space = _SPACE[joined]
    inside = np.concatenate([[True], space]).astype(np.int8)
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == -1), np.flatnonzero(change == 1)
    # A word's hash is a polynomial in its bytes: a difference of running sums, shifted back to the word's start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_RANDOM[joined] * _powers(_BASE, len(joined)), dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(joined))[starts] + (ends - starts).astype(np.uint64))
    runs = np.zeros(len(words), np.uint64)
    for k in range(min(width, len(words))):
        runs[: len(words) - k] = runs[: len(words) - k] * _NEXT + words[k:]
    runs = mix(runs)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    out = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= width:
            sorted_runs = np.sort(runs[first : last - width + 1])
            out.append(sorted_runs[np.append(True, sorted_runs[1:] != sorted_runs[:-1])])
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for word in words[first:last]:
                whole = whole * _NEXT + word
            out.append(mix(whole))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
