"""Stored steps leave nothing behind of what was shuffled for them."""

import os
import tempfile
import time
from pathlib import Path

from agebook.sources.store import materialised


def shuffled():
    folders = (os.environ.get("SPARK_LOCAL_DIRS") or tempfile.gettempdir()).split(",")
    return {p for folder in folders for p in Path(folder).glob("blockmgr-*/*/shuffle_*.data")}


def left_of(write):
    """New shuffle files that are still there some seconds after ``write``."""
    before = shuffled()
    write()
    for _ in range(50):
        if not (left := shuffled() - before):
            break
        time.sleep(0.2)
    return left


def test_steps_free_their_shuffles(spark):
    sums = spark.range(1000).selectExpr("id % 7 k", "id").groupBy("k").sum("id")
    assert not left_of(lambda: materialised(sums, "sums"))
