"""Forecast requests: validation, targets, the prior month and manual entries.

Requests are few next to the ledger; joins against the ledger are plain
equi-joins that adaptive execution turns into broadcasts once it has seen
the request side's real size, and into sort-merge joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agebook.functions.amounts import positive, read_decimal
from agebook.functions.hashing import unit_hash
from agebook.functions.hashing import SEED
from agebook.functions.months import month_text, request_month
from agebook.functions.names import Corrections, add_clean_key
from agebook.functions.text import strip
from agebook.operators.reports import newest_model
from agebook.sources.ledger import BUCKETS

DEFAULT_THRESHOLD = 0.2


def entry_amount(text):
    """Amount of a manual entry: a decimal literal, else null."""
    return read_decimal(strip(text))


def _entry_ok(e):
    return (~F.coalesce(strip(e["description"]) == "", F.lit(True))) & (
        F.coalesce(positive(entry_amount(e["amount"])), F.lit(False))
    )


def request_validate(requests: DataFrame, tenants: DataFrame, models: DataFrame,
                     ar_ledger: DataFrame) -> DataFrame:
    """Every request with ``valid`` and the first failed check as ``reason``."""
    known = tenants.select("client_id", F.lit(True).alias("_known")).distinct()
    model = newest_model(models).select(
        "client_id",
        (F.col("classifier_path").isNotNull() & F.col("regressor_path").isNotNull()
         & (F.col("classifier_path") != "") & (F.col("regressor_path") != "")).alias("_model_ok"),
    )
    data = ar_ledger.select("client_id").distinct().withColumn("_has_data", F.lit(True))
    df = requests.join(known, "client_id", "left").join(model, "client_id", "left").join(data, "client_id", "left")
    month = request_month(F.col("target_month"))
    thr = F.col("carry_threshold")
    reason = (
        F.when(month.isNull(), "bad_month")
        .when(~F.coalesce(positive(F.col("target_total")), F.lit(False)), "bad_total")
        .when(thr.isNotNull() & ~(thr.between(0, 1) & ~F.isnan(thr)), "bad_threshold")
        .when(F.col("_known").isNull(), "unknown_client")
        .when(~F.coalesce(F.col("_model_ok"), F.lit(False)), "no_model")
        .when(F.col("_has_data").isNull(), "no_data")
    )
    n_entries = F.coalesce(F.size(F.filter(F.col("additional_entries"), _entry_ok)), F.lit(0))
    return df.select(
        "request_id", "client_id", reason.isNull().alias("valid"), reason.alias("reason"),
        month.alias("target_month"), "target_total",
        F.coalesce(thr, F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        F.greatest(n_entries, F.lit(0)).cast("int").alias("n_entries"),
    )


def valid_requests(requests: DataFrame, validated: DataFrame) -> DataFrame:
    """Valid requests with their raw payload (column targets and entries)."""
    ok = validated.where("valid").select("request_id", F.col("target_month").alias("month"), "threshold")
    return requests.join(ok, "request_id").select(
        "request_id", "client_id", "month", "target_total", "threshold", "column_targets", "additional_entries"
    )


def target_resolve(valid: DataFrame) -> DataFrame:
    """Effective grand total and column targets; omitted columns count as 0."""
    ct = F.col("column_targets")
    fields = ["b0_30", "b31_60", "b61_90", "b90_plus"]
    has = ct.isNotNull() & F.greatest(*[ct[f].isNotNull() for f in fields])
    ts = {f"t{f[1:]}": F.when(has, F.coalesce(ct[f], F.lit(0.0))) for f in fields}
    total = ts["t0_30"] + ts["t31_60"] + ts["t61_90"] + ts["t90_plus"]
    return valid.select(
        "request_id", has.alias("has_columns"), *[v.alias(k) for k, v in ts.items()],
        F.when(has & (total > 0), total).otherwise(F.col("target_total")).alias("effective_total"),
    )


def prior_month(valid: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of the calendar month before each request's target.

    Returns (rows, rejected); ``row_ord`` numbers a request's rows by load
    time, then name. Requests with no such rows are rejected as
    ``no_prior_month``.
    """
    req = valid.select("request_id", "client_id", F.col("month").alias("target_month"),
                       F.add_months("month", -1).alias("month"))
    rows = req.join(stored, ["client_id", "month"])
    w = Window.partitionBy("request_id").orderBy("created_at", "description")
    rows = rows.withColumn("row_ord", F.row_number().over(w).cast("int"))
    rejected = valid.join(rows.select("request_id").distinct(), "request_id", "left_anti").select(
        "request_id", F.lit("no_prior_month").alias("reason")
    )
    return rows, rejected


PRIOR_COLS = ["request_id", "row_ord", "description", *BUCKETS, "total", "predicted"]


def prior_rows(prior: DataFrame) -> DataFrame:
    """Prior rows with the projection's column names (p_*, pt)."""
    return prior.select(
        "request_id", "client_id", "row_ord", "description",
        F.col("b_current").alias("p_current"), F.col("b0_30").alias("p0_30"), F.col("b31_60").alias("p31_60"),
        F.col("b61_90").alias("p61_90"), F.col("b90_plus").alias("p90_plus"), F.col("total").alias("pt"),
        "target_month",
    )


def entries(valid: DataFrame) -> DataFrame:
    """Valid manual entries, one row each, with their position in the list."""
    ex = valid.select("request_id", F.posexplode("additional_entries").alias("entry_ord", "e"))
    return ex.where(_entry_ok(F.col("e"))).select(
        "request_id", F.col("entry_ord").cast("int"), strip(F.col("e.description")).alias("description"),
        entry_amount(F.col("e.amount")).alias("amount"),
    )


def entry_split(valid: DataFrame, prior: DataFrame, corr: Corrections) -> DataFrame:
    """Entries with ``matched``: the clean key occurs among the prior rows."""
    e = add_clean_key(entries(valid), "description", "ckey", corr)
    keys = add_clean_key(prior.select("request_id", "description"), "description", "ckey", corr)
    keys = keys.select("request_id", "ckey").distinct().withColumn("matched", F.lit(True))
    return e.join(keys, ["request_id", "ckey"], "left").select(
        "request_id", "entry_ord", "description", "amount", F.coalesce("matched", F.lit(False)).alias("matched"),
        "ckey",
    )


def carry_proba(client: str, month_txt, description) -> F.Column:
    """Stand-in carry probability from the row key (used when no model is supplied)."""
    return unit_hash(SEED, F.col(client), month_txt, F.col(description), "carry")


def carry_score(prior: DataFrame, valid: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Prior rows whose carry probability reaches the request's threshold
    (clamped to [0, 1]). ``scores`` may supply (request_id, row_ord,
    carry_proba) from a trained model; otherwise a key hash stands in."""
    df = prior.join(valid.select("request_id", "threshold"), "request_id")
    if scores is None:
        df = df.withColumn("carry_proba", carry_proba("client_id", month_text(F.col("target_month")), "description"))
    else:
        df = df.join(scores, ["request_id", "row_ord"])
    thr = F.least(F.greatest(F.col("threshold"), F.lit(0.0)), F.lit(1.0))
    return df.where(F.col("carry_proba") >= thr).select("request_id", "row_ord", "description", "carry_proba")
