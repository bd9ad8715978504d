"""Words and word windows of a text, hashed in bulk.

A word is a run of characters other than space and the controls tab to carriage
return; every other character, Unicode spaces included, belongs to a word.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text``; none for null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores added until no column in ``taken`` has it; letter case makes no difference."""
    known = {x.lower() for x in taken}
    while name.lower() in known:
        name += "_"
    return name


def hashes(items: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each item."""
    return np.fromiter(map(xxh64_intdigest, items), np.uint64, len(items))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def window_hashes(item_hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """The hash of each run of ``width`` consecutive items, by the place where it starts.

    Hashes with different seeds are independent, so two of them tell windows
    apart where 64 bits would not.
    """
    n = len(item_hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factors = np.random.default_rng([width, seed]).integers(0, 2**63, width, np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(factors):
        total += item_hashes[k : k + n] * factor
    return _mixed(total)
