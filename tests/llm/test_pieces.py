"""Piece ids against the sentencepiece library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from agebook.llm.pieces import Pieces, encode_documents, pieces
from agebook.llm.vocabulary import tokenizer_file


@pytest.fixture(scope="module")
def model():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_ids_match_the_library(spark, data_dir, model):
    library, own, rng = SentencePieceProcessor(model_proto=model), pieces(model), random.Random(0)
    letters = "aeiotnrsh  !'é日🙂Ǆ1\n\t.-ABC▁"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    texts += ["", " ", "   x  ", "a" * 3000, "thequickbrownfox" * 300, "<s></s><unk>", "\n\n  \n", "ab" * 700 + " " * 90]
    for text in texts:
        ids = list(memoryview(own.encode(text)).cast("i"))
        assert ids == library.encode(text), text[:80]
        if "▁" not in text:
            assert own.decode(ids) == text


def test_long_run_is_handed_over_early(model):
    stream = pieces(model).stream("internationalisation" * 50_000)
    assert next(stream) > 0  # long before the end is read


def test_shared_beginnings_are_read_once(model):
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    library, own = SentencePieceProcessor(model_proto=model), Pieces(model)
    own.sizes = Counted(own.sizes)
    texts = ["internationalisation" + a + b for a in "abcdefgh" for b in "xyz"]
    assert [list(memoryview(i).cast("i")) for i in own.encode_all([*texts, None, texts[0]])] == [*library.encode(texts), [], library.encode(texts[0])]
    assert own.sizes.asked < 4 * len(texts)


def test_rows(spark, model):
    docs = spark.createDataFrame([(1, "a cat", 1), (2, None, 1), (2, "", 1)], "doc_id long, text string, ids int")
    rows = sorted(tuple(r) for r in encode_documents(docs, model).collect())
    library = SentencePieceProcessor(model_proto=model)
    assert rows == [(1, 2, library.encode("a cat"), True), (2, 0, [], True), (2, 0, [], True)]
    assert encode_documents(docs.limit(0), model).count() == 0
