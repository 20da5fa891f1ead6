"""Token counts and ids of whole texts, as the tokenizers library gives them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.llm.transducer import Transducer, transducer
from agebook.llm.vocabulary import tokenizer_file
from agebook.sources.tables import Tables

CONTEXT = 2048

#: Bytes of text that the transducer reads at once.
AT_ONCE = 1 << 20


def _groups(texts: Iterable[str | None], machine: Transducer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts as one stream of words at a time, with the place where each text ends."""
    held, ends, size = [], [], 0
    for text in texts:
        held.append(machine.vocabulary.stream(text))
        size += len(held[-1])
        ends.append(size)
        if size >= AT_ONCE:
            yield np.frombuffer(b"".join(held), np.uint8), np.array(ends)
            held, ends, size = [], [], 0
    if ends:
        yield np.frombuffer(b"".join(held), np.uint8), np.array(ends)


def count_texts(texts: Iterable[str | None], tokenizer_json: str) -> np.ndarray:
    machine = transducer(tokenizer_json)
    counts = [np.zeros(0, np.int64)]
    for stream, ends in _groups(texts, machine):
        so_far = np.concatenate([[0], np.cumsum(machine.run(stream)[1], dtype=np.int64)])
        counts.append(np.diff(so_far[ends], prepend=0))
    return np.concatenate(counts)


def encoded_texts(texts: Iterable[str | None], tokenizer_json: str) -> Iterator[bytes]:
    """Each text's ids as little-endian unsigned 32-bit numbers."""
    machine = transducer(tokenizer_json)
    for stream, ends in _groups(texts, machine):
        ids, so_far = machine.ids(stream)
        so_far = np.concatenate([[0], so_far])
        begin = 0
        for end in so_far[ends].tolist():
            yield ids[begin:end].tobytes()
            begin = end


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Tokens of each text, 0 for null, without any added special tokens."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(count_texts(texts, tokenizer_json))

    return count(text)


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = CONTEXT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, UTF-8 bytes, tokens, and whether they exceed ``limit``.

    A null text counts as empty. Special strings inside texts are one token
    each. Repeated rows are each returned; other columns are not read.
    """
    counted = docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col(text), tokenizer_json).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return token_counts(Tables(spark, folder).documents, f.read())
