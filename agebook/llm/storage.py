"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from agebook.session import scratch_path, written


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under ``spark.checkpoint.dir`` and reads it back.

    Later steps start from the written rows, so a lost executor costs only its
    running tasks and no earlier work is repeated. The folder's own retention
    removes these tables.
    """
    return written(df, scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}"))


class Steps:
    """Stored tables that only the next steps of a job read; ``clear`` removes the ones so far."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(self.spark, f"{name}-{uuid.uuid4().hex}")
        self.paths.append(path)
        return written(df, path)

    def clear(self) -> None:
        while self.paths:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
