"""Writing tables: ledger snapshots and report files.

Writers never replace existing data: each write goes to a new snapshot
folder under the given path, and readers take the newest snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.session import scratch_path, written
from agebook.sources.reports import CSV_HEADER


def _snapshot(path: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{path.rstrip('/')}/snapshot={stamp}-{uuid.uuid4().hex[:8]}"


def materialised(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once in the shared checkpoint folder and reads it back, so
    that its several uses share the work and a lost executor repeats none."""
    return written(df, scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}"))


def write_ledger(df: DataFrame, path: str, partition_col: str = "month") -> str:
    """Write the merged ledger as a new snapshot partitioned by month;
    returns the snapshot folder."""
    target = _snapshot(path)
    df.repartition(partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(target)
    return target


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot under ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    snaps = sorted(st.getPath().toString() for st in fs.listStatus(p) if st.getPath().getName().startswith("snapshot="))
    return spark.read.parquet(snaps[-1])


def write_report_json(df: DataFrame, path: str) -> str:
    """JSON Lines report files, one folder per tenant and month, in a new snapshot."""
    target = _snapshot(path)
    df.repartition("client_id", "target_month").write.mode("errorifexists").partitionBy(
        "client_id", "target_month").json(target)
    return target


def write_report_csv(lines: DataFrame, path: str) -> str:
    """CSV report files, one folder per tenant and month, in a new snapshot:
    lines in order, the total last. Quotes are doubled inside quoted text, so
    that names with commas, quotes or line breaks read back unchanged."""
    target = _snapshot(path)
    keys = ["client_id", "target_month"]
    ordered = lines.repartition(*keys).sortWithinPartitions(*keys, F.col("line").asc_nulls_last())
    ordered.select(*keys, *[F.col(c).alias(h) for c, h in CSV_HEADER.items()]).write.mode("errorifexists").partitionBy(
        *keys).csv(target, header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return target
