"""Words of many texts at once, as arrays.

A word is a run of bytes other than the six ASCII blanks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text, and texts, handled at once.
AT_ONCE, TEXTS = 1 << 20, 50_000

_BYTES = np.random.default_rng(2026).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 4096
_NEAR = np.cumprod(np.full(_STEP, 0x9E3779B97F4A7C15, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers, so that any of their bits may be used."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) ^ (x >> np.uint64(32))


class Words:
    """The words of a group of texts. ``of``: for each word, the number of its text."""

    def __init__(self, texts: list[bytes]):
        self.texts = len(texts)
        self.stream = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        full = np.flatnonzero(~BLANK[self.stream])
        self.full = full
        new = np.flatnonzero(np.diff(full, prepend=-2) > 1)
        self.first = new  # of each word, in ``full``
        self.size = np.diff(new, append=len(full))
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.of = np.searchsorted(ends, full[new], "right")
        self.counts = np.bincount(self.of, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.first):
            return np.zeros(0, np.uint64)
        place = np.arange(len(self.full)) - np.repeat(self.first, self.size)
        values = _BYTES[self.stream[self.full]] * _NEAR[place % _STEP]
        if (far := place >= _STEP).any():
            values[far] *= mixed((place[far] // _STEP).astype(np.uint64)) | np.uint64(1)
        return mixed(np.add.reduceat(values, self.first) + self.size.astype(np.uint64))


def groups(texts: Iterable[str | None], lower: bool) -> Iterator[Words]:
    """Texts in order, some megabytes at a time; null texts are empty."""
    held, size = [], 0
    for text in texts:
        own = (text or "").encode("utf-8", "replace")
        held.append(own.lower() if lower else own)
        size += len(own)
        if size >= AT_ONCE or len(held) >= TEXTS:
            yield Words(held)
            held, size = [], 0
    if held:
        yield Words(held)
