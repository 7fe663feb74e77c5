"""Hashes of all words of a text at once, with numpy; used inside tasks by several operators."""

from __future__ import annotations

import numpy as np

# Odd multipliers of the polynomial over a text's bytes, and a random number for each byte value.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


class Powers:
    """Powers of BASE and of its inverse modulo 2**64, extended to the longest text seen."""

    def __init__(self):
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def to(self, n: int) -> None:
        if n > len(self.up):
            size = 1 << n.bit_length()
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, dtype=np.uint64)])
                for b in (np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64)))
            )


POWERS = Powers()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word (run of other than ASCII white space), A-Z lower-cased, in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    POWERS.to(len(raw) + 1)
    inside = np.r_[False, ~WHITE[raw], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[raw] * POWERS.up[: len(raw)])]
    return mixed((sums[ends] - sums[starts]) * POWERS.down[starts])


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words; a shorter text of at least one word counts as one run."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : len(words) - n + 1 + i]
    return mixed(out + np.uint64(n))
