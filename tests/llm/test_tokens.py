"""Token ids and counts against the tokenizers library, and packing as an exact round trip."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from agebook.llm import packing, transducer
from agebook.llm.tokens import count_texts, encoded_texts, token_counts
from agebook.llm.vocabulary import tokenizer_file


@pytest.fixture(scope="module")
def file():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def odd_texts():
    rng = random.Random(1)
    letters = "aeiotnrsh!'é日🙂Ǆ1 \n\t.S-&"
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for _ in range(1500)]
    return made + [
        None, "", " ", "a\x1cb İ ΑΣ <|endoftext|>x's 12", "é I'M don't<|startoftext|><|endoftext|>", "<|endof", "the cat" * 3000,
        "a" * 50_000, "x y z\x85w", "......--- !!!'''s", "the " * 20_000, "é ẛ̣",
    ]


def test_ids_and_counts_match_the_library(file):
    library = Tokenizer.from_str(file)
    texts = odd_texts()
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoded_texts(texts, file)] == want
    assert count_texts(texts, file).tolist() == [len(w) for w in want]


def test_starting_afresh_changes_nothing(file, monkeypatch):
    texts = odd_texts()
    want = count_texts(texts, file).tolist()
    monkeypatch.setattr(transducer, "TABLE_CELLS", 70_000)
    assert [int(count_texts([t], file)[0]) for t in texts] == want


def test_count_rows(spark, file):
    docs = spark.createDataFrame([(1, "the cat", 5), (2, None, 5), (2, "", 5), (3, "é", 5)], "doc_id long, text string, n_tokens long")
    rows = {tuple(r) for r in token_counts(docs, file, limit=1).collect()}
    assert rows == {(1, 7, 2, True), (2, 0, 0, False), (3, 2, 1, False)}
    assert token_counts(docs.limit(0), file).count() == 0


@pytest.mark.parametrize("size", [16, 64])
def test_packing_round_trip(spark, file, size, monkeypatch):
    monkeypatch.setattr(packing, "MERGED", 3)
    texts = odd_texts()[:400] + [None, "the " * 5000, "same", "same"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(11)
    rows = packing.pack(docs, file, size=size, open_windows=4).toPandas()
    library = Tokenizer.from_str(file)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert rows["length"].sum() == sum(map(len, ids))
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        at = 0
        for p in pieces.itertuples():
            assert p.start == at and p.doc_tokens == len(ids[doc_id])
            assert p.ids_crc32 == zlib.crc32(np.array(ids[doc_id][at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids[doc_id])
    sizes = []
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"].to_numpy() == np.concatenate([[0], pieces["length"].cumsum()[:-1]])).all()
        sizes.append(int(pieces["length"].sum()))
    short = [s for s in sizes if s < size]
    assert max(sizes) == size and all(s & (s - 1) == 0 for s in short) and len(short) == len(set(short))


def test_packing_an_empty_table(spark, file):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), file).count() == 0
