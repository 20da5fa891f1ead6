"""Encodes and decodes text with a SentencePiece BPE model, in one pass.

At each character one piece can end a valid encoding, which gives a lattice
with one way back from each place. Only the places that a piece could still
begin at are kept open. As soon as all ways back from them meet in one boundary,
the ids before it are final and are handed over.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from agebook.llm.merges import Neighbours, made_at
from agebook.llm.vocabulary import tokenizer_file
from agebook.sources.tables import Tables

SPACE = "▁"

#: Bytes of encoded runs and parts that a worker keeps, about, before it starts afresh; what one takes besides its characters and ids.
KEPT, EACH = 180 << 20, 220

#: Texts read at once.
TEXTS = 2000

#: Lengths to try where no longer piece can end.
SHORT = (2, 1)

#: Characters read between two looks for a common boundary.
LOOK = 64


class Pieces:
    """The model's pieces and which of them may stand side by side."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        self.ids, self.raw, self.byte = {}, [b""] * n, [0] * 256
        for k in range(n):
            piece = library.id_to_piece(k)
            if library.is_byte(k):
                self.byte[int(piece[3:5], 16)] = k
                self.raw[k] = bytes((int(piece[3:5], 16),))
            elif not (library.is_control(k) or library.is_unknown(k) or library.is_unused(k)):
                self.ids[piece] = k
                self.raw[k] = piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, self.ids), default=1)
        self.spaces = {len(p): k for p, k in self.ids.items() if not p.strip(SPACE)}
        for length in self.spaces.keys() - {1}:
            del self.ids[SPACE * length]
        long = sorted((p for p in self.ids if len(p) > 1), key=lambda p: -library.get_score(self.ids[p]))
        born, halves, ranks = [-1] * (n + 1), {}, {}
        self.neighbours = Neighbours(born, halves, ranks)
        ranked = {p: rank for rank, p in enumerate(long)}
        for piece, rank in ranked.items():
            for k in range(1, len(piece)):
                left, right = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                if left is not None and right is not None:
                    ranks[left << 32 | right] = rank
        for piece in sorted(long, key=len):
            for k in range(1, len(piece)):
                left, right = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                if left is not None and right is not None and self.neighbours.holds(left, right, joined=True):
                    halves[self.ids[piece]], born[self.ids[piece]] = (left, right), made_at(ranked[piece], max(born[left], born[right]))
                    break
            else:
                del self.ids[piece]  # merges never lead to it
        self.other = n  # any character without a piece: it joins nothing and is written as bytes
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces must not go on after a space")
        joins = {c for p in self.ids if len(p) > 1 for c in p}
        alone = "".join(re.escape(c) for c in "\n\t\r" if c not in joins)
        self.runs = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.pairs = {p[k:k + 2] for p in self.ids for k in range(len(p) - 1)}
        sizes: dict[str, set[int]] = {}
        for p in self.ids:
            if len(p) > 2:
                sizes.setdefault(p[-3:], {1, 2}).add(len(p))
        self.sizes = {end: tuple(sorted(own, reverse=True)) for end, own in sizes.items()}  # of pieces by their last three characters
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _keep(self, run: str, ids: bytes) -> None:
        self.known[run] = ids
        self.held += EACH + 2 * len(run) + len(ids)

    def stream(self, text: str, last: list[int] | None = None, size: list[int] | None = None) -> Iterator[int]:
        """The ids of a run of characters, as soon as they are final.

        ``last`` and ``size`` hold, for each place, the piece that ends there and
        its length. What they hold of the text's beginning is not looked for again.
        """
        find, allowed, other = self.ids.get, self.neighbours.allowed, self.other
        sizes, judged = self.sizes.get, self.neighbours.known.get
        if last is None:
            last, size = [-1], [0]
        base = 0  # the place that the lists begin at

        def path(end: int) -> Iterator[int]:
            out = []
            while end > base:
                out.append(end)
                end -= size[end - base]
            for end in reversed(out):
                if last[end - base] == other:
                    yield from (self.byte[b] for b in text[end - 1].encode("utf-8", "replace"))
                else:
                    yield last[end - base]

        for end in range(len(last), len(text) + 1):
            for length in sizes(text[end - 3:end], SHORT) if end > 2 else SHORT:
                begin = end - length
                if begin < base:
                    continue
                piece = find(text[begin:end])
                if piece is None:
                    if length > 1:
                        continue
                    piece = other
                if begin:
                    before = last[begin - base]
                    fits = judged(before << 32 | piece)
                    if not (allowed(before, piece) if fits is None else fits):
                        continue
                last.append(piece)
                size.append(length)
                break
            if end - base >= LOOK + self.longest and end % LOOK == 0:
                heads = set(range(end - self.longest + 1, end + 1))
                while len(heads) > 1:
                    latest = max(heads)
                    heads.discard(latest)
                    heads.add(latest - size[latest - base])
                meet = heads.pop()
                if meet > base:
                    yield from path(meet)
                    last, size, base = last[meet - base:], size[meet - base:], meet
        yield from path(len(text))

    def _run(self, run: str, last: list[int], size: list[int]) -> list[int]:
        """The ids of one run. Spaces that no word takes are joined last, most first."""
        ids = list(self.stream(run, last, size))
        if run.startswith(SPACE * 2):
            alone = next((k for k, i in enumerate(ids) if i != self.spaces[1]), len(ids))
            joined, left = [], alone
            while left:
                joined.append(max(size for size in self.spaces if size <= left))
                left -= joined[-1]
            ids[:alone] = [self.spaces[size] for size in joined]
        return ids

    def _parts(self, run: str) -> list[str]:
        """A run cut between characters that stand together in no piece; the spaces before it stay whole."""
        pairs, first = self.pairs, len(run) - len(run.lstrip(SPACE)) + 1
        cuts = [k for k in range(first, len(run)) if run[k - 1:k + 1] not in pairs]
        return [run[a:b] for a, b in zip([0, *cuts], [*cuts, len(run)])] if cuts else [run]

    def _learn(self, parts: set[str]) -> None:
        """Reads each part once, in order, so that it goes on from the beginning it shares with the one before."""
        before, last, size = "", [-1], [0]
        for part in sorted(parts):
            same = 0
            for a, b in zip(before, part):
                if a != b:
                    break
                same += 1
            del last[same + 1:], size[same + 1:]
            self._keep(part, array("i", self._run(part, last, size)).tobytes())
            before = part

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as 32-bit numbers. No piece spans two runs, so each distinct run is read once, as
        are the parts that runs share."""
        found = [self.runs.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if self.held > KEPT:
            self.known.clear()
            self.held = 0
        known = self.known
        parted = {run: self._parts(run) for run in set().union(*found).difference(known)}
        self._learn(set().union(*parted.values()).difference(known))
        for run, parts in parted.items():
            if len(parts) > 1:
                self._keep(run, b"".join(map(known.__getitem__, parts)))
        return [b"".join(map(known.__getitem__, runs)) for runs in found]

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of some ids; the space put before every text is taken off again."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """One encoder per worker process, kept from task to task."""
    return Pieces(model)


def encode_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ids, their number, and whether decoding them gives the text back.

    Null and empty texts have no ids. Repeated rows are each returned; other
    columns are not read.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pieces(model)
        for batch in batches:
            for begin in range(0, len(batch), TEXTS):
                rows = batch.slice(begin, TEXTS)
                texts = rows[1].to_pylist()
                ids = [np.frombuffer(i, "i") for i in own.encode_all(texts)]
                counts = np.array([len(i) for i in ids])
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype("i"), np.concatenate(ids))
                restored = [own.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([rows[0], pa.array(counts, pa.int64()), lists, pa.array(restored)], [key, "n_ids", "ids", "restored"])

    rows = docs.select(key, text)
    schema = StructType([rows.schema[key], *StructType.fromDDL("n_ids long, ids array<int>, restored boolean")])
    return rows.mapInArrow(encoded, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return encode_documents(Tables(spark, folder).documents, f.read())
