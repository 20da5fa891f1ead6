"""N-gram tries in compact arrays that are searched in place.

Level n holds n-grams sorted by their first n - 1 words, so the successors of a
context lie together. Where they begin is a rising sequence in Elias-Fano form.
A successor below level 2 is written as its place among the successors of the
context without its first word, a much smaller number than the word's own.
Probabilities and back-off weights are quantised to 8 bits.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np


class EliasFano:
    """A rising sequence of whole numbers: low bits as they are, high bits in unary."""

    def __init__(self, low: np.ndarray, high: np.ndarray, width: int):
        self.low, self.high, self.width = low, high, width
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        width = next(w for w in (0, 8, 16, 32) if w >= width)
        low = (values & ((1 << width) - 1)).astype(np.uint8 if width <= 8 else np.uint16 if width == 16 else np.uint32)
        bits = np.zeros((top >> width) + n + 1, np.uint8)
        bits[(values >> width) + np.arange(n)] = 1
        return (low if width else low[:0]), np.packbits(bits, bitorder="little"), width

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at some places: finds the byte with the place's bit, then the bit."""
        byte = np.searchsorted(self.before, at, "right") - 1
        rest, bits, found = at - self.before[byte], self.high[byte], np.zeros(len(at), np.int64)
        for k in range(8):
            one = (bits >> k) & 1
            found = np.where((one == 1) & (rest == 0), k, found)
            rest = rest - one
        high = byte * 8 + found - at
        return high << self.width | self.low[at] if self.width else high


def _quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of up to 256 steps, and the mean value of each step."""
    order = np.argsort(values, kind="stable")
    step = np.empty(len(values), np.uint8)
    step[order] = np.arange(len(values)) * 256 // max(1, len(values))
    size = np.maximum(np.bincount(step, minlength=256), 1)
    return step, (np.bincount(step, values, 256) / size).astype(np.float32)


def build(words: np.ndarray, counts: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], unseen: float, total: int, discount: float) -> dict[str, np.ndarray]:
    """The trie's arrays. ``words``: sorted hashes with their ``counts``; ``levels``: for 2 words and more,
    n-grams as word numbers [row, place] with counts, closed under leaving out the first or last word.

    Every context's probabilities add up to 1: what counts lose by ``discount``
    goes to the next shorter context.
    """
    out = {"words": words, "counts": counts}
    log = np.log10((1 - unseen) * counts / total)
    ids, above = np.arange(len(words))[:, None], (np.arange(len(words))[:, None], counts)
    keys = [(ids, log)]
    for n, (grams, seen) in enumerate(levels, 2):
        order = np.lexsort(grams.T[::-1])
        grams, seen = grams[order], seen[order]
        parent = _rows(above[0], grams[:, :-1])
        shorter = _rows(keys[-1][0], grams[:, 1:])
        own = np.maximum(seen - discount, 0) / above[1][parent]
        left = np.clip(1 - np.bincount(parent, own, len(above[0])), 1e-9, 1)
        chance = np.log10(own + left[parent] * 10 ** keys[-1][1][shorter])
        starts = np.searchsorted(parent, np.arange(len(above[0]) + 1))
        for name, part in zip(("low", "high", "width"), EliasFano.encode(starts)):
            out[f"{name}{n}"] = np.atleast_1d(part)
        successor = grams[:, -1] if n == 2 else shorter - first_of[grams[:, -2]]
        out[f"next{n}"] = successor.astype(np.uint16 if successor.max(initial=0) < 1 << 16 else np.uint32)
        out[f"step{n}"], out[f"chance{n}"] = _quantised(chance)
        out[f"left_step{n}"], out[f"left{n}"] = _quantised(np.log10(left))
        if n == 2:
            first_of = starts
        keys.append((grams, chance))
        above = grams, seen
    return out


def _rows(table: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where each asked row stands in a table of distinct sorted rows that has it."""
    both = np.concatenate([table, asked])
    _, number = np.unique(both, axis=0, return_inverse=True)
    return number.ravel()[len(table):]


class Trie:
    """The arrays in one unnamed temporary file, mapped into memory and searched there."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        file = tempfile.TemporaryFile()
        places = {}
        for name, a in arrays.items():
            file.write(b"\0" * (-file.tell() % 8))
            places[name] = file.tell(), a.dtype, len(a)
            file.write(np.ascontiguousarray(a).tobytes())
        file.write(b"\0")
        file.flush()
        self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        file.close()
        for name, (at, kind, n) in places.items():
            setattr(self, name, np.frombuffer(self.map, kind, n, at))
        self.starts = {n: EliasFano(getattr(self, f"low{n}"), getattr(self, f"high{n}"), int(getattr(self, f"width{n}")[0])) for n in (2, 3)}

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, -1 for words that are not in the trie."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def _successor(self, n: int, context: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Where level ``n`` has ``asked`` among a context's successors, -1 if nowhere; by halving their range."""
        low, end = self.starts[n][context], self.starts[n][context + 1]
        high, after = end.copy(), getattr(self, f"next{n}")
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) >> 1
            less = after[middle] < asked[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        found = low < end
        found[found] = after[low[found]] == asked[found]
        return np.where(found, low, -1)

    def search(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word after those before it in its text: log10 of what the longest known n-gram says,
        and whether that was found. Where it was not, the word's own probability is still to be added."""
        out, found = np.zeros(len(words)), np.zeros(len(words), bool)
        if not len(words) or not len(self.words):
            return out, found
        before, second = np.concatenate([[-1], words[:-1]]), np.concatenate([[-1, -1], words[:-2]])[: len(words)]
        before = np.where(begins, -1, before)
        second = np.where(begins | np.concatenate([[True], begins[:-1]]), -1, second)
        pair, known = np.full(len(words), -1), np.flatnonzero((before >= 0) & (words >= 0))
        pair[known] = self._successor(2, before[known], words[known])
        context = np.where(second >= 0, np.concatenate([[-1], pair[:-1]]), -1)
        hit = pair >= 0
        out[hit], found[hit] = self.chance2[self.step2[pair[hit]]], True
        missed = ~hit & (before >= 0)
        out[missed] = self.left2[self.left_step2[before[missed]]]
        both = np.flatnonzero(context >= 0)
        place = np.full(len(both), -1)
        has = pair[both] >= 0
        place[has] = self._successor(3, context[both][has], pair[both][has] - self.starts[2][before[both][has]])
        full = both[place >= 0]
        out[full] = self.chance3[self.step3[place[place >= 0]]]
        shorter = both[place < 0]
        out[shorter] += self.left3[self.left_step3[context[shorter]]]
        return out, found
