"""Hashes of all words of a text at once, in numpy."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at a time; blocks end between words.
BLOCK_BYTES = 1 << 20
#: ASCII blanks, which divide words.
IS_BLANK = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
BYTE_VALUES = np.random.default_rng(71).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """The first `n` powers of a number, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 14), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def _block_hashes(data: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(IS_BLANK[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of the text in order, A-Z in lower case.

    Words are runs of other characters than ASCII blanks. NULL and blank texts have none.
    """
    data = (text or "").encode("utf-8", "replace").lower()
    if len(data) <= BLOCK_BYTES:
        return _block_hashes(np.frombuffer(data, np.uint8)) if data else np.zeros(0, np.uint64)
    blanks = np.flatnonzero(IS_BLANK[np.frombuffer(data, np.uint8)])
    cuts, at = [0], 0
    while len(data) - at > BLOCK_BYTES:
        place = np.searchsorted(blanks, at + BLOCK_BYTES, "right") - 1
        place += place < 0 or blanks[place] <= at  # a word longer than a block makes a longer one
        if place >= len(blanks):
            break
        at = int(blanks[place])
        cuts.append(at)
    return np.concatenate([_block_hashes(np.frombuffer(data[a:b], np.uint8)) for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True)])
