"""Merging loads into the stored ledger, storing approvals and resolving tenants.

Plain parquet has no MERGE, so a merge is a pure DataFrame function: the
latest version of every key wins, computed with one shuffle on the key.
``agebook.sources.store`` writes the result by replacing only the months a
batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agebook.functions.months import ledger_month
from agebook.functions.text import strip
from agebook.operators.forecasts import newest_approvals
from agebook.sources.ledger import AGING_FIELDS, BUCKETS

RAW_KEY = ["client_id", "month", "description"]
APPROVED_COLS = ["client_id", "month", "description", *BUCKETS, "total", "is_override", "user_added",
                 "auto_generated", "is_new", "is_adjustment", "predicted", "model_version", "approved_by",
                 "approved_at", "approval_comment", "origin"]


def flat_loads(ar_ledger: DataFrame) -> DataFrame:
    """Stored documents as flat rows keyed exactly as stored (any month text);
    null aging fields stay null."""
    return ar_ledger.select(
        "client_id", "month", "description",
        *[F.col("aging").getField(f).alias(b) for b, f in AGING_FIELDS.items()],
        "total", "predicted", "created_at",
    )


def upsert_actuals(loads: DataFrame) -> DataFrame:
    """One row per key: values of the latest load (ties: greatest total, then
    greatest 0-30), and the key's first load time. Idempotent: merging the
    result with any of its inputs again changes nothing."""
    w = Window.partitionBy(*RAW_KEY).orderBy(F.col("created_at").desc(), F.col("total").desc(),
                                             F.col("b0_30").desc_nulls_last(), *[F.col(b).desc_nulls_last()
                                                                                 for b in BUCKETS])
    first = F.min("created_at").over(Window.partitionBy(*RAW_KEY))
    df = loads.withColumn("_first", first).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return df.select(*RAW_KEY, *BUCKETS, "total", "predicted", F.col("_first").alias("created_at"))


def load_counts(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Per load (rows sharing a created_at): keys touched and keys inserted,
    i.e. not present before that load (neither stored nor in an earlier load)."""
    keyed = batch.select(*RAW_KEY, "created_at")
    prior_keys = existing.select(*RAW_KEY, F.lit(None).cast("timestamp").alias("created_at"))
    allk = keyed.unionByName(prior_keys)
    firsts = allk.groupBy(*RAW_KEY).agg(
        F.min("created_at").alias("_first_seen"),
        F.count_if(F.col("created_at").isNull()).alias("_stored"),
    )
    touched = keyed.distinct().join(firsts, RAW_KEY)
    return touched.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("touched"),
        F.count_if((F.col("_stored") == 0) & (F.col("created_at") == F.col("_first_seen"))).alias("inserted"),
    )


def approved_candidates(approvals: DataFrame, origin: str = "web") -> DataFrame:
    """Every approved line as a candidate predicted row, with the ordering
    columns (approval_id, pos) that decide between candidates of one key."""
    ex = approvals.select(
        "approval_id", "client_id", ledger_month(F.col("target_month")).alias("month"), "model_version",
        "approved_by", "approved_at", F.col("comment").alias("approval_comment"),
        F.posexplode("predictions").alias("pos", "p"),
    )
    aged = [F.coalesce(F.col("p")[c], F.lit(0.0)) for c in ["b0_30", "b31_60", "b61_90", "b90_plus"]]
    return ex.select(
        "approval_id", "client_id", "month", strip(F.col("p.description")).alias("description"), "pos",
        F.coalesce(F.col("p.current"), aged[0]).alias("b_current"),
        aged[0].alias("b0_30"), aged[1].alias("b31_60"), aged[2].alias("b61_90"), aged[3].alias("b90_plus"),
        F.coalesce(F.col("p.total"), aged[0] + aged[1] + aged[2] + aged[3]).alias("total"),
        *[F.coalesce(F.col("p")[f], F.lit(False)).alias(f)
          for f in ["is_override", "user_added", "auto_generated", "is_new", "is_adjustment"]],
        F.lit(True).alias("predicted"), "model_version", "approved_by", "approved_at", "approval_comment",
        F.lit(origin).alias("origin"),
    )


def approved_rows(approvals: DataFrame, origin: str = "web") -> DataFrame:
    """Approved lines as predicted ledger rows; for one key the newest approval
    wins, and within it the later line. Provenance flags are kept."""
    df = approved_candidates(approvals, origin)
    w = Window.partitionBy("client_id", "month", "description").orderBy(
        F.col("approved_at").desc(), F.col("approval_id").desc(), F.col("pos").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*APPROVED_COLS)


def apply_approvals(stored: DataFrame, approved: DataFrame, overwrite_actuals: bool = False) -> DataFrame:
    """The stored ledger with approved rows upserted. Actual rows win over
    approvals unless ``overwrite_actuals`` is set, and a stored row that was
    approved later stays (if the ledger tells when). A replaced row keeps its first load time; a new one
    is loaded when it is approved."""
    keys = ["client_id", "month", "description"]
    if "approved_at" in stored.columns:
        newer = stored.where("predicted").groupBy(*keys).agg(F.max("approved_at").alias("_before"))
        approved = approved.join(newer, keys, "left").where("_before is null or approved_at >= _before").drop("_before")
    if not overwrite_actuals:
        actual = stored.where(~F.col("predicted")).select(*keys)
        approved = approved.join(actual, keys, "left_anti")
    kept = stored.join(approved.select(*keys), keys, "left_anti")
    first = stored.groupBy(*keys).agg(F.min("created_at").alias("created_at"))
    approved = approved.join(first, keys, "left").withColumn("created_at", F.coalesce("created_at", "approved_at"))
    return kept.unionByName(approved, allowMissingColumns=True)


def retrain_queue(approvals: DataFrame) -> DataFrame:
    """Tenants whose newest approvals ask for retraining (or all approved
    tenants when ``retrain`` is absent)."""
    latest = newest_approvals(approvals)
    return latest.groupBy("client_id").agg(F.max("approved_at").alias("approved_at"),
                                           F.bool_or(F.coalesce("retrain", F.lit(True))).alias("retrain"))


def client_resolve(names: DataFrame, tenants: DataFrame) -> DataFrame:
    """Match each name to a registered tenant ignoring case (earliest
    created, then smallest id), or give it a new deterministic id."""
    t = tenants.select(F.lower("name").alias("_k"), "client_id", "created_at")
    best = t.groupBy("_k").agg(F.min_by("client_id", F.struct("created_at", "client_id")).alias("matched_id"))
    df = names.select("client_name").distinct().withColumn("_k", F.lower("client_name"))
    df = df.join(best, "_k", "left")
    new_id = F.substring(F.sha2(F.concat(F.lit("tenant|"), F.col("client_name")), 256), 1, 24)
    return df.select(
        "client_name", "matched_id", F.col("matched_id").isNull().alias("created"),
        F.coalesce("matched_id", new_id).alias("client_id"),
    )


def register_tenants(resolved: DataFrame, tenants: DataFrame, at_col=None) -> DataFrame:
    """The tenant table with the newly created tenants appended."""
    now = at_col if at_col is not None else F.current_timestamp()
    new = resolved.where("created").select("client_id", F.col("client_name").alias("name"), now.alias("created_at"))
    return tenants.select("client_id", "name", "created_at").unionByName(new)
