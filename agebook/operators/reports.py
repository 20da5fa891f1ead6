"""History reports over the stored ledger.

Every report is a grouped aggregate or a window over the whole ledger for all
tenants at once; grouping keys always start with ``client_id``, so a shuffle
spreads tenants and customers over the cluster and partial aggregation runs
map-side before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agebook.functions.months import ledger_month
from agebook.sources.ledger import BUCKETS

STAT_COLUMNS = {"total": "total", "current": "b_current", "0_30": "b0_30", "31_60": "b31_60",
                "61_90": "b61_90", "90_plus": "b90_plus"}
SHARE_NAMES = {"b_current": "current", "b0_30": "0_30", "b31_60": "31_60", "b61_90": "61_90",
               "b90_plus": "90_plus"}
# Bucket mix assumed for a tenant with no usable history (sums to 1).
DEFAULT_RATIOS = {"current": 0.45, "0_30": 0.35, "31_60": 0.12, "61_90": 0.05, "90_plus": 0.03}


def _five_sum(df_cols=BUCKETS):
    return sum((F.col(b) for b in df_cols[1:]), F.col(df_cols[0]))


def customer_stats(training: DataFrame) -> DataFrame:
    """Per tenant and customer: mean, sample deviation and count of the total
    and each bucket over all its months."""
    aggs = []
    for name, col in STAT_COLUMNS.items():
        aggs += [
            F.avg(col).alias(f"desc_{name}_mean"),
            F.stddev_samp(col).alias(f"desc_{name}_std"),
            F.count(col).alias(f"desc_{name}_count"),
        ]
    return training.groupBy("client_id", "description").agg(*aggs)


def customer_bucket_mix(training: DataFrame) -> DataFrame:
    """Per tenant and customer: mean share of each bucket in the five-bucket
    sum; rows with a non-positive sum count with share 0."""
    s = _five_sum()
    return training.groupBy("client_id", "description").agg(
        *[F.avg(F.when(s > 0, F.col(b) / s).otherwise(F.lit(0.0))).alias(f"share_{n}")
          for b, n in SHARE_NAMES.items()]
    )


def bucket_share_stats(stored: DataFrame) -> DataFrame:
    """Per tenant: mean and sample deviation of each bucket's share over rows
    whose five-bucket sum is positive."""
    s = _five_sum()
    shares = stored.where(s > 0).select("client_id", *[(F.col(b) / s).alias(n) for b, n in SHARE_NAMES.items()])
    aggs = []
    for n in SHARE_NAMES.values():
        aggs += [F.avg(n).alias(f"mean_{n}"), F.stddev_samp(n).alias(f"std_{n}")]
    return shares.groupBy("client_id").agg(*aggs, F.count(F.lit(1)).alias("n_rows"))


def column_ratios(tenants: DataFrame, share_stats: DataFrame) -> DataFrame:
    """Expected bucket mix of a tenant's report, from history or the default."""
    names = list(SHARE_NAMES.values())
    means = share_stats.select("client_id", *[f"mean_{n}" for n in names])
    df = tenants.select("client_id").join(means, "client_id", "left")
    total = sum((F.col(f"mean_{n}") for n in names[1:]), F.col(f"mean_{names[0]}"))
    usable = total.isNotNull() & (total > 0)
    return df.select(
        "client_id",
        *[F.when(usable, F.col(f"mean_{n}") / total).otherwise(F.lit(DEFAULT_RATIOS[n])).alias(f"ratio_{n}")
          for n in names],
        usable.alias("from_history"),
    )


def month_positions(df: DataFrame) -> DataFrame:
    """(client_id, month, month_idx): zero-based order of each tenant's
    distinct months. Works on the small distinct-month table only."""
    months = df.select("client_id", "month").distinct()
    w = Window.partitionBy("client_id").orderBy("month")
    return months.withColumn("month_idx", (F.dense_rank().over(w) - 1).cast("int"))


def month_index(ar_ledger: DataFrame) -> DataFrame:
    """Zero-based position of each distinct month within its tenant."""
    m = ledger_month(F.col("month"))
    rows = ar_ledger.select("client_id", m.alias("month")).where(F.col("month").isNotNull())
    return month_positions(rows)


def customer_recency(training: DataFrame) -> DataFrame:
    """Rank customers by recency, then frequency, then summed balance."""
    idx = month_positions(training)
    n_months = idx.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_months"))
    rows = training.select("client_id", "month", "description", "total").join(idx, ["client_id", "month"])
    per = rows.groupBy("client_id", "description").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("total").alias("mean_total"),
        F.sum("total").alias("sum_total"),
        F.max("month_idx").cast("int").alias("last_idx"),
    ).join(n_months, "client_id")
    per = per.withColumn("recency", F.col("last_idx") / (F.col("n_months") - 1 + F.lit(1e-9)))
    w = Window.partitionBy("client_id").orderBy(
        F.col("recency").desc(), F.col("n_rows").desc(), F.col("sum_total").desc(), F.col("description").asc()
    )
    return per.withColumn("rank", F.row_number().over(w).cast("int")).drop("n_months")


RECORD_FIELDS = ["description", *BUCKETS, "total", "predicted", "model_version", "approved_at", "approved_by"]


def monthly_history(stored: DataFrame) -> DataFrame:
    """Per tenant and month: the records sorted by name, the month's total and
    actual / predicted counts."""
    return stored.groupBy("client_id", "month").agg(
        F.sort_array(F.collect_list(F.struct(*RECORD_FIELDS))).alias("records"),
        F.sum("total").alias("total_amount"),
        F.count_if(~F.col("predicted")).alias("actual_count"),
        F.count_if(F.col("predicted")).alias("predicted_count"),
    ).withColumn("has_predictions", F.col("predicted_count") > 0)


def _history_counts(stored: DataFrame) -> DataFrame:
    return stored.groupBy("client_id").agg(
        F.count_distinct("month").alias("months"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("predicted")).alias("actual_records"),
        F.count_if(F.col("predicted")).alias("predicted_records"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def history_summary(tenants: DataFrame, stored: DataFrame) -> DataFrame:
    """Per tenant: months, records split into actual and predicted, first and
    last month; zeros and nulls for a tenant without rows."""
    df = tenants.select("client_id").join(_history_counts(stored), "client_id", "left")
    return df.select(
        "client_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["months", "records", "actual_records",
                                                                 "predicted_records"]],
        "first_month",
        "last_month",
    )


def newest_model(models: DataFrame) -> DataFrame:
    """Newest registry record per tenant (greatest created_at, then model_id)."""
    w = Window.partitionBy("client_id").orderBy(F.col("created_at").desc(), F.col("model_id").desc())
    return models.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_model(models: DataFrame) -> DataFrame:
    """The newest model record of each tenant, whatever its status."""
    return newest_model(models).select(
        "client_id", "model_id", "version", "status", "created_at", "training_samples",
        "classifier_path", "regressor_path",
    )


def clients_summary(tenants: DataFrame, stored: DataFrame, models: DataFrame) -> DataFrame:
    """One line per tenant plus a grand line (client_id null) over all tenants."""
    counts = _history_counts(stored).drop("months")
    pred = stored.where("predicted").groupBy("client_id", "month").agg(F.max("approved_at").alias("approved"))
    last_pred = pred.groupBy("client_id").agg(
        F.max_by(F.struct(F.col("month").alias("m"), F.col("approved").alias("a")), F.col("month")).alias("lp")
    ).select("client_id", F.col("lp.m").alias("last_predicted_month"), F.col("lp.a").alias("last_approved_at"))
    model = newest_model(models).select(
        "client_id", F.col("version").alias("model_version"), F.col("status").alias("model_status"),
        F.col("created_at").alias("model_created_at"),
    )
    per = (
        tenants.select("client_id", "name")
        .join(counts, "client_id", "left")
        .join(model, "client_id", "left")
        .join(last_pred, "client_id", "left")
        .select(
            "client_id", "name",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["records", "actual_records",
                                                                     "predicted_records"]],
            "first_month", "last_month", "model_version", "model_status", "model_created_at",
            "last_predicted_month", "last_approved_at",
        )
    )
    grand = per.agg(
        F.lit(None).cast("string").alias("client_id"),
        F.lit(None).cast("string").alias("name"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ["records", "actual_records",
                                                                        "predicted_records"]],
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.lit(None).cast("string").alias("model_version"),
        F.lit(None).cast("string").alias("model_status"),
        F.lit(None).cast("timestamp").alias("model_created_at"),
        F.lit(None).cast("date").alias("last_predicted_month"),
        F.lit(None).cast("timestamp").alias("last_approved_at"),
    )
    return per.unionByName(grand)


def last_month(tenants: DataFrame, ar_ledger: DataFrame) -> DataFrame:
    """Per tenant: latest month of any kind and latest month of actuals."""
    m = ledger_month(F.col("month"))
    rows = ar_ledger.select("client_id", m.alias("month"), "predicted").where(F.col("month").isNotNull())
    agg = rows.groupBy("client_id").agg(
        F.max("month").alias("last_any"), F.max(F.when(~F.col("predicted"), F.col("month"))).alias("last_actual")
    )
    return tenants.select("client_id").join(agg, "client_id", "left")


def client_list(tenants: DataFrame, ar_ledger: DataFrame, models: DataFrame) -> DataFrame:
    """Every tenant with its latest predicted month and newest model, if any."""
    m = ledger_month(F.col("month"))
    pred = (
        ar_ledger.where(F.col("predicted")).select("client_id", m.alias("month"))
        .groupBy("client_id").agg(F.max("month").alias("latest_predicted_month"))
    )
    model = newest_model(models).select("client_id", F.col("version").alias("model_version"),
                                        F.lit(True).alias("_has"))
    return (
        tenants.select("client_id", "name", "created_at")
        .join(pred, "client_id", "left")
        .join(model, "client_id", "left")
        .select("client_id", "name", "created_at", "latest_predicted_month",
                F.coalesce("_has", F.lit(False)).alias("has_model"), "model_version")
    )


def recent_weights(stored: DataFrame) -> DataFrame:
    """Weight of each customer: the sum of its last three actual totals,
    or 1 when that sum is not positive."""
    actual = stored.where(~F.col("predicted"))
    w = Window.partitionBy("client_id", "description").orderBy(F.col("month").desc())
    last3 = actual.withColumn("_rn", F.row_number().over(w)).where("_rn <= 3")
    agg = last3.groupBy("client_id", "description").agg(F.sum("total").alias("last3_total"))
    return agg.withColumn("weight", F.when(F.col("last3_total") > 0, F.col("last3_total")).otherwise(F.lit(1.0)))


def customer_series(stored: DataFrame) -> DataFrame:
    """Each customer's actual monthly totals and aged buckets in month order."""
    actual = stored.where(~F.col("predicted"))
    w = Window.partitionBy("client_id", "description").orderBy("month")
    return actual.select(
        "client_id", "description", "month", F.row_number().over(w).cast("int").alias("seq"),
        "b0_30", "b31_60", "b61_90", "b90_plus", "total",
    )


def month_snapshot(stored: DataFrame) -> DataFrame:
    """Each tenant-month's flat rows, numbered by customer name."""
    w = Window.partitionBy("client_id", "month").orderBy("description")
    return stored.select(
        "client_id", "month", F.row_number().over(w).cast("int").alias("pos"), "description",
        *BUCKETS, "total", "predicted", "model_version", "approved_at",
    )


def aging_totals_rollup(stored: DataFrame) -> DataFrame:
    """Bucket sums of actual balances per tenant and month, with tenant
    subtotals and a grand total (a rollup: one shuffle, partial sums map-side)."""
    actual = stored.where(~F.col("predicted"))
    sums = [F.sum(c).alias(c) for c in [*BUCKETS, "total"]]
    rolled = actual.rollup("client_id", "month").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_rows"), *sums
    )
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "client").otherwise("all")
    return rolled.select(level.alias("level"), "client_id", "month", "n_rows", *BUCKETS, "total")


def customer_aliases(ar_ledger: DataFrame, corrections) -> DataFrame:
    """Groups of a tenant's raw names that share one cleaned, case-free key.

    Names are cleaned once per distinct (tenant, name) after a partial count,
    so the heavy ledger is only counted, never re-shuffled whole.
    """
    names = ar_ledger.groupBy("client_id", "description").agg(F.count(F.lit(1)).alias("n"))
    names = corrections.clean(names, "description", "_clean").withColumn("clean_key", F.lower("_clean"))
    grouped = names.groupBy("client_id", "clean_key").agg(
        F.sort_array(F.collect_list("description")).alias("variants"),
        F.sum("n").alias("n_rows"),
    )
    return grouped.select(
        "client_id", "clean_key", "variants", F.size("variants").cast("int").alias("n_variants"), "n_rows"
    ).where("n_variants >= 2")
