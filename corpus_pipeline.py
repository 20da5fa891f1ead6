"""Cleans a document corpus and packs it for language-model training.

``STAGES`` are applied in order, each to what the one before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agebook.llm.language import with_one_language
from agebook.llm.packing import pack
from agebook.llm.simhash import without_near_duplicates
from agebook.llm.storage import stored
from agebook.llm.toxicity import without_toxic
from agebook.llm.vocabulary import tokenizer_file
from agebook.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents predicted to be toxic."""
    return without_toxic(docs, sf_dir)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that no one language prevails in."""
    return with_one_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens; one row per piece."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return pack(docs, f.read())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to all documents; what each one keeps is written before the next reads it."""
    docs = Tables(spark, sf_dir).documents
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
