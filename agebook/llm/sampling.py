"""Bounded, repeatable samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def per_label(rows: DataFrame, key: str, label: str, n: int) -> DataFrame:
    """About ``n`` rows of each label, or all where there are fewer, with the label's count in ``of_label``.

    Rows are chosen by a hash of their key, so the same rows are chosen again.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("of_label"))
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return rows.join(counts, label).where(place * F.col("of_label") < n)
