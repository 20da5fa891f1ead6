"""Training sets for the carry classifier and the bucket regressors.

Month pairing uses the tenant's *observed* months: each row is joined to the
same customer in the next month present in that tenant's ledger. The month
positions come from the small distinct-month table, so the pairing is one
equi-join on (client_id, description, month_idx) rather than a window over a
whole tenant.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agebook.functions.months import ledger_month
from agebook.operators.reports import customer_bucket_mix, customer_stats, month_positions
from agebook.sources.ledger import AGED, BUCKETS

TRAIN_FRACTION = 0.8


def _indexed(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    idx = month_positions(training)
    last = idx.groupBy("client_id").agg(F.max("month_idx").alias("_last"))
    rows = training.join(idx, ["client_id", "month"])
    return rows, last


def carry_labels(training: DataFrame, with_values: bool = False) -> DataFrame:
    """Label 1 when the customer appears in the tenant's next observed month.

    The tenant's last month has no next month and gives no rows.
    """
    rows, last = _indexed(training)
    nxt = rows.select("client_id", "description", (F.col("month_idx") - 1).alias("month_idx"),
                      F.lit(1).alias("label"))
    keep = ["client_id", "month", "description"] + ([*BUCKETS, "total"] if with_values else [])
    out = (
        rows.join(last, "client_id")
        .where(F.col("month_idx") < F.col("_last"))
        .join(nxt, ["client_id", "description", "month_idx"], "left")
        .select(*keep, F.coalesce("label", F.lit(0)).cast("int").alias("label"))
    )
    return out


def next_month_targets(training: DataFrame) -> DataFrame:
    """Rows that carry, with the next observed month's four aged buckets."""
    rows, _ = _indexed(training)
    nxt = rows.select(
        "client_id", "description", (F.col("month_idx") - 1).alias("month_idx"),
        *[F.col(b).alias("y" + b[1:]) for b in AGED],
    )
    return rows.join(nxt, ["client_id", "description", "month_idx"]).select(
        "client_id", "month", "description", *BUCKETS, "total", "y0_30", "y31_60", "y61_90", "y90_plus"
    )


def feature_enrich(labels: DataFrame, training: DataFrame) -> DataFrame:
    """Labelled rows with the customer's history statistics and bucket mix."""
    stats = customer_stats(training)
    mix = customer_bucket_mix(training)
    out = labels.join(stats, ["client_id", "description"], "left").join(mix, ["client_id", "description"], "left")
    first = [c for c in labels.columns]
    return out.select(*first, *[c for c in out.columns if c not in first])


def season_features(ar_ledger: DataFrame) -> DataFrame:
    """Year, month number, and the month's angle as sine and cosine."""
    m = ledger_month(F.col("month"))
    rows = ar_ledger.select("client_id", m.alias("month"), "description").where(F.col("month").isNotNull())
    return add_season(rows)


def add_season(df: DataFrame) -> DataFrame:
    angle = F.lit(2 * math.pi) * (F.month("month") - 1) / F.lit(12.0)
    return df.withColumns({
        "year": F.year("month").cast("int"),
        "month_num": F.month("month").cast("int"),
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
    })


def month_split(rows: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: the first floor(fraction * n) of each tenant's distinct
    months are 'train', the rest 'test'; a month never straddles both."""
    months = rows.select("client_id", "month").distinct()
    w = Window.partitionBy("client_id")
    ranked = months.withColumn("_pos", F.dense_rank().over(w.orderBy("month"))).withColumn(
        "_n", F.count(F.lit(1)).over(w)
    )
    split = ranked.select(
        "client_id", "month",
        F.when(F.col("_pos") <= F.floor(F.col("_n") * fraction), "train").otherwise("test").alias("split"),
    )
    return rows.join(split, ["client_id", "month"])


def chrono_split(labels: DataFrame, targets: DataFrame) -> DataFrame:
    """Time split of both training sets, tagged 'carry' and 'bucket'."""
    carry = month_split(labels.select("client_id", "month", "description")).withColumn("set", F.lit("carry"))
    bucket = month_split(targets.select("client_id", "month", "description")).withColumn("set", F.lit("bucket"))
    cols = ["set", "client_id", "month", "description", "split"]
    return carry.select(*cols).unionByName(bucket.select(*cols))


TOKEN = r"[\p{L}\p{N}_]{2,}"


def name_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: lower-cased word tokens (two or more word characters)
    followed by adjacent token pairs."""
    toks = F.regexp_extract_all(F.lower(F.col("description")), F.lit(TOKEN), 0)
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_toks") - 1, F.lit(1))),
        lambda i: F.concat(F.element_at("_toks", i), F.lit(" "), F.element_at("_toks", i + 1)),
    )
    return (
        df.withColumn("_toks", toks)
        .withColumn("terms", F.when(F.size("_toks") >= 2, F.concat("_toks", pairs)).otherwise(F.col("_toks")))
        .drop("_toks")
    )


def name_tfidf(split_rows: DataFrame, min_df: int = 2) -> DataFrame:
    """TF-IDF weights of name terms learnt per tenant on its train rows.

    idf = ln((1 + n) / (1 + df)) + 1 over terms seen in at least ``min_df``
    train rows; each row's weights are L2-normalised. Long form: one row per
    (row, term) so the vocabulary never has to fit on one machine.
    """
    key = ["client_id", "month", "description"]
    terms = name_terms(split_rows).select(*key, "split", F.explode("terms").alias("term"))
    tf = terms.groupBy(*key, "split", "term").agg(F.count(F.lit(1)).alias("tf"))
    train = tf.where(F.col("split") == "train")
    n = split_rows.where(F.col("split") == "train").groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    dfreq = train.groupBy("client_id", "term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    vocab = dfreq.join(n, "client_id").select(
        "client_id", "term", (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf")
    )
    w = tf.join(vocab, ["client_id", "term"]).withColumn("raw", F.col("tf") * F.col("idf"))
    norm = Window.partitionBy(*key)
    out = w.withColumn("weight", F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(norm)))
    return out.where(F.col("weight") > 0).select(*key, "term", "weight")


NUMERIC_INPUTS = [*BUCKETS, "total", "year", "month_num", "month_sin", "month_cos"]


def numeric_scale(split_rows: DataFrame, training: DataFrame) -> DataFrame:
    """Standardise ten inputs with each tenant's train-split mean and
    population deviation (a zero deviation counts as 1)."""
    key = ["client_id", "month", "description"]
    rows = add_season(split_rows.join(training.select(*key, *BUCKETS, "total"), key))
    stats = rows.where(F.col("split") == "train").groupBy("client_id").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in NUMERIC_INPUTS],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in NUMERIC_INPUTS],
    )
    out = rows.join(stats, "client_id", "left")
    return out.select(
        *key,
        *[((F.col(c) - F.col(f"_m_{c}")) /
           F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}"))).alias(f"z_{c}")
          for c in NUMERIC_INPUTS],
    )


def carry_rate_report(labels_with_values: DataFrame) -> DataFrame:
    """Per tenant and month: customers and balance that carry into the next
    observed month."""
    carried = F.col("label") == 1
    return labels_with_values.groupBy("client_id", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(carried).alias("n_carried"),
        F.sum("total").alias("balance"),
        F.coalesce(F.sum(F.when(carried, F.col("total"))), F.lit(0.0)).alias("carried_balance"),
    ).withColumn("carry_rate", F.col("n_carried") / F.col("n_rows")).select(
        "client_id", "month", "n_rows", "n_carried", "carry_rate", "balance", "carried_balance"
    )
