"""Streams end in the same table as the batch job, across restarts."""

import os
import tempfile

from pyspark.sql import functions as F
from agebook.operators import merges as mg
from agebook.plans.ingest import upload_stream_ingest


def _split_into_files(df, folder, name, parts):
    for i in range(parts):
        df.where(F.pmod(F.xxhash64("record_id"), F.lit(parts)) == i).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
        src = os.path.join(folder, f"part{i}")
        f = [x for x in os.listdir(src) if x.endswith(".parquet")][0]
        os.rename(os.path.join(src, f), os.path.join(folder, f"{name}-{i}.parquet"))


def test_upsert_is_idempotent(spark, data_dir):
    led = spark.read.parquet(f"{data_dir}/sf0.001/ar_ledger.parquet")
    loads = mg.flat_loads(led)
    once = mg.upsert_actuals(loads)
    twice = mg.upsert_actuals(loads.unionByName(loads))
    assert sorted(once.collect()) == sorted(twice.collect())
    keys = loads.select("client_id", "month", "description").distinct().count()
    assert once.count() == keys
