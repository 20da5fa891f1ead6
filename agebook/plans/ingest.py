"""Upload ingest end to end: workbook cells -> resolved tenants -> ledger upsert."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.operators import ingest as ig
from agebook.operators import merges as mg
from agebook.session import scratch_path
from agebook.sources.ledger import BUCKETS
from agebook.sources.store import materialised
from agebook.streaming.upserts import file_stream, run_upsert_stream

LOAD_COLS = ["client_id", "month", "description", *BUCKETS, "total", "predicted", "created_at"]


def standard_rows(cells: DataFrame) -> DataFrame:
    """Canonical ledger rows of all dated sheets. Headers and column roles, one
    short row a sheet, are written once, so that cells are read for them once."""
    headers = materialised(ig.header_detect(cells), "sheet-headers")
    roles = materialised(ig.column_roles(cells, headers), "sheet-roles")
    return ig.ledger_standardize(cells, headers, roles, ig.sheet_month(cells))


def upload_documents(cells: DataFrame, tenants: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ledger documents from uploaded workbooks with tenant ids resolved.

    Returns (documents, failed workbooks, resolved names). A workbook that
    yields no customer rows at all is reported as failed and loads nothing.
    """
    accepted = ig.excel_cells(cells)
    rows = materialised(ig.total_derive(ig.row_filter(standard_rows(accepted))).where("keep_upload"), "upload-rows")
    failed = ig.failed_workbooks(accepted, rows)
    docs = ig.aging_reshape(rows)
    resolved = mg.client_resolve(docs.select("client_name"), tenants)
    docs = docs.join(resolved.select("client_name", "client_id"), "client_name")
    return docs, failed, resolved


def document_loads(docs: DataFrame) -> DataFrame:
    """Documents in the flat load layout used by the ledger merge."""
    return docs.select("client_id", "month", "description",
                       *[F.col("aging").getField(f).alias(b) for b, f in
                         zip(BUCKETS, ["current", "0_30", "31_60", "61_90", "90_plus"])],
                       "total", "predicted", "created_at")


def upload_ingest(cells: DataFrame, tenants: DataFrame, ar_ledger: DataFrame) -> tuple[DataFrame, DataFrame,
                                                                                       DataFrame]:
    """The stored ledger after upserting every uploaded workbook, the failed
    workbooks, and the tenant table with new tenants registered."""
    docs, failed, resolved = upload_documents(cells, tenants)
    loads = mg.flat_loads(ar_ledger).unionByName(document_loads(docs))
    return mg.upsert_actuals(loads), failed, mg.register_tenants(resolved, tenants)


def merge_ledger(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert loads: latest load's values per key, first load time kept."""
    rows = batch.select(*LOAD_COLS, F.col("created_at").alias("loaded_at"))
    if state is not None:
        rows = state.unionByName(rows)
    order = F.struct(F.col("loaded_at"), F.col("total"), F.col("b0_30"))
    agg = rows.groupBy("client_id", "month", "description").agg(
        F.max_by(F.struct(*BUCKETS, "total", "predicted", "loaded_at"), order).alias("v"),
        F.min("created_at").alias("created_at"))
    return agg.select("client_id", "month", "description", *[F.col(f"v.{c}").alias(c) for c in BUCKETS],
                      "v.total", "v.predicted", "created_at", "v.loaded_at")


def upload_stream_ingest(spark: SparkSession, source: str, tenants: DataFrame, ar_ledger: DataFrame,
                         folder: str | None = None, schema=None) -> DataFrame:
    """Ingest workbook cells as they arrive (one file of cells per
    micro-batch) into the stored ledger by upsert; restartable."""
    folder = folder or scratch_path(spark, f"upload_stream_ingest/{uuid.uuid4().hex}")
    schema = schema or spark.read.parquet(f"{source}/sheet_cells.parquet").schema
    stream = file_stream(spark, source, "sheet_cells", schema)
    base = merge_ledger(None, mg.flat_loads(ar_ledger))

    def convert(batch):
        docs, _failed, _ = upload_documents(batch, tenants)
        return document_loads(docs)

    def merge(state, batch):
        return merge_ledger(state if state is not None else base, batch)

    q, table = run_upsert_stream(stream, convert, merge, folder)
    q.awaitTermination()
    return table.read().drop("loaded_at")
