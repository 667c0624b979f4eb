"""Word shingles of a text as sorted 64-bit hashes, and min-hash keys of such sets."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240607)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = bytes(range(256)).lower()
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, 1 << 16), "down": _powers(_BASE_INVERSE, 1 << 16)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= 1 << 16:
        return _POWERS["up"][:n], _POWERS["down"][:n]
    return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def located_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text's UTF-8 bytes, and each word's 64-bit hash, first byte and end.

    A-Z are lower-cased; words are parted by ASCII white space.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return data, run_hashes(_BYTE_VALUES[data], starts, ends), starts, ends


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``values`` from a start to before its end."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers_to(len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up)])
    return _mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """The 64-bit hash of each word of the text."""
    return located_words(text)[1]


def shingle_set(text: str | None, k: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``k`` words.

    A text of fewer words has its whole word sequence as its one shingle; one without
    words has none.
    """
    words = word_hashes(text)
    k = min(k, len(words))
    if not k:
        return words
    n = len(words) - k + 1
    total = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        total = _mix(total + words[i : i + n] * np.uint64(2 * i + 1))
    return np.unique(total)


def min_hash_keys(hashes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band: a hash of the set's minima under ``rows`` random orders.

    Two sets of Jaccard similarity s share a given band's key with probability s**rows.
    """
    factors = np.random.default_rng(7).integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), 2048):
        part = hashes[start : start + 2048]
        least = np.minimum(least, (factors[:, None] * part[None, :]).min(axis=1))
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        keys = _mix(keys * np.uint64(_BASE) + column)
    return keys.view(np.int64)
