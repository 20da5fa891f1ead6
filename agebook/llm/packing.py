"""Packs documents into fixed-length training sequences.

Each task keeps a bounded number of open windows. A document goes to the
window it fits best; when none fits, the fullest window is topped up with the
document's beginning and emitted full. What the tasks have left over is merged
in groups until one remainder is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.llm.storage import stored
from agebook.llm.tokens import encoded_texts
from agebook.llm.vocabulary import tokenizer_file
from agebook.sources.tables import Tables

WINDOW = 2048
END_ID = 1

#: Windows that a task keeps open at a time.
OPEN_WINDOWS = 32

#: Tasks whose leftovers one later task merges.
MERGED = 256

COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
SCHEMA = ", ".join(f"{c} long" for c in COLUMNS)


class Piece(NamedTuple):
    """Part of a document: ``ids`` are 4 bytes each, ``start`` counts the document's ids before them."""

    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = 4 * tokens
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + tokens, ids=self.ids[at:])


def packed(pieces: Iterator[Piece], size: int, open_windows: int) -> Iterator[list[Piece]]:
    """Full windows; at the end one shorter window, if anything is left."""
    windows: list[tuple[int, list[Piece]]] = []  # (tokens, pieces)
    for piece in pieces:
        while piece.ids:
            n = len(piece.ids) // 4
            if n >= size:
                full, piece = piece.cut(size)
                yield [full]
                continue
            fits = [(size - used - n, k) for k, (used, _) in enumerate(windows) if used + n <= size]
            if fits:
                gap, k = min(fits)
                windows[k][1].append(piece)
                windows[k] = (size - gap, windows[k][1])
                if not gap:
                    yield windows.pop(k)[1]
                break
            if len(windows) < open_windows:
                windows.append((n, [piece]))
                break
            used, held = windows.pop(max(range(len(windows)), key=lambda k: windows[k][0]))
            head, piece = piece.cut(size - used)
            yield [*held, head]
    left, used = [], 0
    for piece in (p for _, held in windows for p in held):
        while used + len(piece.ids) // 4 >= size:
            head, piece = piece.cut(size - used)
            yield [*left, head]
            left, used = [], 0
        if piece.ids:
            left.append(piece)
            used += len(piece.ids) // 4
    if left:
        yield left


def _powers_of_two(window: list[Piece]) -> Iterator[list[Piece]]:
    """A window cut into power-of-two lengths, which need no padding, longest first."""
    n = sum(len(p.ids) // 4 for p in window)
    while n:
        size = 1 << (n.bit_length() - 1)
        taken, need = [], size
        while need:
            head, rest = window[0].cut(min(need, len(window[0].ids) // 4))
            window = [rest, *window[1:]] if rest.ids else window[1:]
            taken.append(head)
            need -= len(head.ids) // 4
        yield taken
        n -= size


def _rows(windows: Iterator[list[Piece]], first_id: int, size: int, last: bool) -> Iterator[pd.DataFrame]:
    """Rows of the windows; unless ``last``, a shorter window keeps its ids for merging."""
    rows = []
    for window in windows:
        short = sum(len(p.ids) // 4 for p in window) < size
        for part in _powers_of_two(window) if short and last else [window]:
            offset = 0
            for p in part:
                n = len(p.ids) // 4
                rows.append((p.doc_id, p.start, n, zlib.crc32(p.ids), p.doc_tokens, first_id, offset, p.ids if short and not last else None))
                offset += n
            first_id += 1
        if len(rows) >= 10_000:
            yield pd.DataFrame(rows, columns=[*COLUMNS, "ids"])
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=[*COLUMNS, "ids"])


def pack(docs: DataFrame, tokenizer_json: str, size: int = WINDOW, end_id: int = END_ID, open_windows: int = OPEN_WINDOWS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    ``length`` ids from ``start`` on stand at ``offset`` of ``sequence_id``;
    ``ids_crc32`` is their checksum as little-endian unsigned 32-bit ids.
    Every document ends with ``end_id``, so a null or empty text is one token.
    Each id lies in exactly one piece. All sequences have ``size`` ids except
    for the very last remainder, which is cut into power-of-two lengths.
    Repeated rows are packed as often as they occur; other columns are not
    read; an empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[Piece]:
        for rows in batches:
            for doc_id, ids in zip(rows["doc_id"], encoded_texts(rows["text"], tokenizer_json)):
                yield Piece(doc_id, 0, ids + end, len(ids) // 4 + 1)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        for rows in _rows(packed(encoded(batches), size, open_windows), task << 32, size, False):
            yield rows.assign(task=task)

    out = stored(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInPandas(first, f"{SCHEMA}, ids binary, task long"), "packed")
    done, left, level = out.where("ids IS NULL").select(*COLUMNS), out.where("ids IS NOT NULL"), 1
    tasks = left.agg(F.max("task")).first()[0]
    while tasks is not None:
        last = tasks < MERGED
        merged = _merging(size, open_windows, level, last)
        out = stored(left.groupBy(F.expr(f"task div {MERGED}").alias("part")).applyInPandas(merged, f"{SCHEMA}, ids binary, task long"), "packed")
        done, left, level = done.union(out.where("ids IS NULL").select(*COLUMNS)), out.where("ids IS NOT NULL"), level + 1
        tasks = None if last else left.agg(F.max("task")).first()[0]
    return done


def _merging(size: int, open_windows: int, level: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs the leftovers of some tasks, each less than one window."""
    def merged(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["task", "offset"])
        pieces = (Piece(*p) for p in zip(rows["doc_id"], rows["start"], rows["ids"], rows["doc_tokens"]))
        first_id = (level << 58) + (int(group[0]) << 24)
        return pd.concat(_rows(packed(pieces, size, open_windows), first_id, size, last)).assign(task=group[0])

    return merged


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return pack(Tables(spark, folder).documents, f.read())
