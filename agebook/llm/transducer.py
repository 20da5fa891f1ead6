"""A word-level BPE vocabulary compiled into a deterministic transducer.

A state stands for all that the end of a text still decides: the bytes that a
longer token may begin with and, for each place where one may begin, the token
before it. Each transition reads one byte and says by how many tokens the text
grows; reading a word's end leads back to the start. States are made when a
text first needs them and kept by the worker process.

Texts are read as many equal chunks side by side. A chunk with a word's end in
it leaves the same state whatever state it was entered with, so a running
maximum over the chunks finds where each one's entry state comes from.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np

from agebook.llm.vocabulary import WordVocabulary

CHUNK = 128

#: Cells of the transition table, 4 bytes each, before the transducer starts afresh.
TABLE_CELLS = 32_000_000

END = 10  # line feed: never part of a word
UNKNOWN = -1
SHIFT = 256  # a table cell is SHIFT * state + tokens + SHIFT // 2


def _packed(held: bytes, starts: list[tuple[int, int, int]]) -> bytes:
    """A state in few bytes: there may be hundreds of thousands."""
    return bytes((len(held),)) + held + array("i", [x for start in starts for x in start]).tobytes()


def _unpacked(state: bytes) -> tuple[bytes, list[tuple[int, int, int]]]:
    held = state[1:state[0] + 1]
    flat = array("i", state[state[0] + 1:])
    return held, list(zip(flat[::3], flat[1::3], flat[2::3]))


class Transducer:
    def __init__(self, tokenizer_json: str):
        self.vocabulary = v = WordVocabulary(tokenizer_json)
        self.prefixes = {t[:k] for tokens in (v.inner, v.final) for t in tokens for k in range(1, len(t))} | v.final.keys()
        self.column = np.full(256, UNKNOWN, np.int64)
        self.column[END] = 0
        self.bytes = [END]
        self._restart()

    def _restart(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.states: list[bytes] = []
        self.inner = np.zeros((1024, 2), np.int32)  # last token so far and its length
        self.final = np.zeros((1024, 2), np.int32)  # the same if the word ends here
        self.table = np.full((1024, max(64, len(self.bytes))), UNKNOWN, np.int32)
        self._state(_packed(b"", [(0, -1, 0)]), (0, 0))

    def _state(self, key: bytes, last: tuple[int, int]) -> int:
        number = self.numbers.get(key)
        if number is not None:
            return number
        number = self.numbers[key] = len(self.states)
        self.states.append(key)
        if number == len(self.table):
            more = max(1024, number // 4)
            self.inner, self.final = (np.concatenate([x, np.zeros((more, 2), np.int32)]) for x in (self.inner, self.final))
            self.table = np.concatenate([self.table, np.full((more, self.table.shape[1]), UNKNOWN, np.int32)])
        self.inner[number] = last
        tokens = 0
        if number:
            token, size, tokens = self._last(*_unpacked(key), self.vocabulary.final)
            self.final[number] = token, size
        self.table[number, 0] = tokens + SHIFT // 2
        return number

    def _last(self, held: bytes, starts: list[tuple[int, int, int]], tokens: dict[bytes, int]) -> tuple[int, int, int]:
        """The one token that may end here, its length, and how many tokens that adds.

        ``starts``: for each place where a token may have begun, how far back
        it is, the token before it, and how many tokens were counted since.
        """
        allowed = self.vocabulary.neighbours.allowed
        for back, before, since in starts:
            if back and (token := tokens.get(held[len(held) - back:])) is not None and (before < 0 or allowed(before, token)):
                return token, back, 1 - since
        return UNKNOWN, 0, 0

    def _step(self, state: int, byte: int) -> None:
        """Fills one cell of the table."""
        held, starts = _unpacked(self.states[state])
        held += bytes((byte,))
        starts = [(back + 1, before, since) for back, before, since in starts]
        token, size, grown = self._last(held, starts, self.vocabulary.inner)
        live = [(back, before, since + grown) for back, before, since in starts if held[len(held) - back:] in self.prefixes]
        key = _packed(held[len(held) - live[0][0]:] if live else b"", [*live, (0, token, 0)])
        number = self._state(key, (token, size))
        self.table[state, self.column[byte]] = number * SHIFT + grown + SHIFT // 2

    def _read(self, states: np.ndarray, columns: np.ndarray) -> np.ndarray:
        cells = self.table[states, columns]
        if (cells < 0).any():
            new = cells < 0
            for state, column in set(zip(states[new].tolist(), columns[new].tolist())):
                self._step(state, self.bytes[column])
            cells = self.table[states, columns]
        return cells

    def run(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of words that end in END: the state after it, and the tokens it adds."""
        seen = np.flatnonzero(np.bincount(stream, minlength=256))
        for byte in seen[self.column[seen] < 0].tolist():
            self.column[byte] = len(self.bytes)
            self.bytes.append(byte)
        if len(self.bytes) > self.table.shape[1]:
            self.table = np.hstack([self.table, np.full((len(self.table), 32), UNKNOWN, np.int32)])
        if self.table.size > TABLE_CELLS:
            self._restart()
        n = len(stream)
        chunks = -(-n // CHUNK)
        columns = np.zeros(chunks * CHUNK, np.int64)
        columns[:n] = self.column[stream]
        columns = np.ascontiguousarray(columns.reshape(chunks, CHUNK).T)
        cells = np.empty((CHUNK, chunks), np.int32)
        state = np.zeros(chunks, np.int32)
        for k in range(CHUNK):
            cells[k] = self._read(state, columns[k])
            state = cells[k] // SHIFT
        ends = columns == 0
        constant = ends.any(axis=0)
        source = np.maximum.accumulate(np.where(constant, np.arange(chunks), -1))
        leaves = np.where(source >= 0, state[source], 0)
        for k in np.flatnonzero(~constant).tolist():  # chunks within one long word, in order
            at = int(leaves[k - 1]) if k else 0
            for j, column in enumerate(columns[:, k].tolist()):
                if (cell := int(self.table[at, column])) < 0:
                    self._step(at, self.bytes[column])
                    cell = int(self.table[at, column])
                cells[j, k], at = cell, cell // SHIFT
            leaves[k] = at
        enters = np.concatenate([[0], leaves[:-1]])
        open_ = np.flatnonzero(constant & (enters > 0))
        state, k = enters[open_], 0
        while len(open_):  # what comes before the first word's end
            cells[k, open_] = found = self._read(state, columns[k, open_])
            goes_on = columns[k, open_] != 0
            open_, state, k = open_[goes_on], found[goes_on] // SHIFT, k + 1
        cells = cells.T.reshape(-1)[:n]
        return cells // SHIFT, cells % SHIFT - SHIFT // 2

    def ids(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and for each byte how many ids end before or at it."""
        states, _ = self.run(stream)
        found = np.full(len(stream), UNKNOWN, np.int32)
        at = np.flatnonzero(stream == END) - 1
        at = at[at >= 0]
        at = at[stream[at] != END]
        tokens = self.final[states[at]]
        while len(at):
            found[at] = tokens[:, 0]
            at = at - tokens[:, 1]
            inside = (at >= 0) & (stream[np.maximum(at, 0)] != END)
            at = at[inside]
            tokens = self.inner[states[at]]
        ends = found >= 0
        return found[ends].astype("<u4"), np.cumsum(ends)


@lru_cache(maxsize=2)
def transducer(tokenizer_json: str) -> Transducer:
    """One transducer per worker process, kept from task to task."""
    return Transducer(tokenizer_json)
