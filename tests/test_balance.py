"""What the balancing steps share is worked out once, on small rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from agebook.functions.names import Corrections
from agebook.plans.forecast import generate_month


def _counted(df, column):
    """``df`` with a count of how often the values of ``column`` are worked out."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def same(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(same, df.schema[column].dataType)(column)), seen


def test_a_month_is_projected_once(spark):
    month, loaded = dt.date(2024, 3, 1), dt.datetime(2024, 4, 1)
    stored = spark.createDataFrame(
        [("c", month, name, 900.0, 800.0, 300.0, 100.0, 0.0, 2100.0, False, loaded) for name in ("A", "B", "D")],
        "client_id string, month date, description string, b_current double, b0_30 double, b31_60 double, b61_90 double, "
        "b90_plus double, total double, predicted boolean, created_at timestamp")
    ranking, ranked = _counted(spark.createDataFrame([("c", "Old", 1), ("c", "Older", 2)], "client_id string, description string, rank int"), "description")
    corrections = Corrections(spark.createDataFrame([("Lmited", "Limited")], "wrong string, correct string"))
    rows = generate_month(stored, ranking, corrections).collect()
    assert sum(r.total for r in rows) == 6300
    assert ranked.value == 2
