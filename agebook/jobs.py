"""Runnable jobs: each takes (spark, folder) and returns the job's DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. The jobs only read
and wire tables; the work lives in ``agebook.operators`` and friends.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.functions.names import Corrections
from agebook.functions.names import loose_key, plain_key
from agebook.operators import audit as au
from agebook.operators import features as feat
from agebook.operators import forecasts as fc
from agebook.operators import ingest as ig
from agebook.operators import merges as mg
from agebook.operators import metrics as mt
from agebook.operators import models as md
from agebook.operators import placement as pl
from agebook.operators import projection as pj
from agebook.operators import reconcile as rc
from agebook.operators import reports as rep
from agebook.operators import requests as rq
from agebook.operators import rolls as ro
from agebook.plans import forecast as fp
from agebook.plans import ingest as ip
from agebook.plans import training as tp
from agebook.session import cut_lineage
from agebook.sources import exports as ex
from agebook.sources.ledger import ledger_scan as _ledger_scan
from agebook.sources.ledger import stored_ledger, training_ledger
from agebook.sources.store import materialised
from agebook.sources.tables import Tables
from agebook.streaming import upserts as su


def side_output(spark: SparkSession, name: str, df: DataFrame) -> str:
    """Write a job's side table (rejections, counts, merged tables) as a new
    folder under the shared checkpoint folder; returns its path."""
    import uuid

    from agebook.session import scratch_path

    path = scratch_path(spark, f"side/{name}/{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return path


def side_path(spark: SparkSession, name: str) -> str:
    import uuid

    from agebook.session import scratch_path

    return scratch_path(spark, f"side/{name}/{uuid.uuid4().hex}")


class Context:
    """Shared inputs of the jobs over one folder of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.t = Tables(spark, root)
        self._corr = None
        self._stored = None
        self._training = None

    @property
    def corrections(self) -> Corrections:
        if self._corr is None:
            self._corr = Corrections(self.t.typo_fixes)
        return self._corr

    def stored(self) -> DataFrame:
        """The stored ledger, kept (memory and disk) for the job's several uses."""
        if self._stored is None:
            self._stored = stored_ledger(self.t.ar_ledger).persist(StorageLevel.MEMORY_AND_DISK)
        return self._stored

    def training(self) -> DataFrame:
        if self._training is None:
            cols = ["client_id", "month", "description", *rep.BUCKETS, "total", "predicted", "created_at"]
            self._training = training_ledger(self.stored().select(*cols), self.corrections).persist(
                StorageLevel.MEMORY_AND_DISK)
        return self._training


# ---- ledger and history reports -------------------------------------------------------------

def ledger_scan(spark, root):
    return _ledger_scan(Context(spark, root).t.ar_ledger)


def customer_stats(spark, root):
    return rep.customer_stats(Context(spark, root).training())


def customer_bucket_mix(spark, root):
    return rep.customer_bucket_mix(Context(spark, root).training())


def bucket_share_stats(spark, root):
    return rep.bucket_share_stats(Context(spark, root).stored())


def column_ratios(spark, root):
    c = Context(spark, root)
    return rep.column_ratios(c.t.tenants, rep.bucket_share_stats(c.stored()))


def customer_recency(spark, root):
    return rep.customer_recency(Context(spark, root).training())


def monthly_history(spark, root):
    return rep.monthly_history(Context(spark, root).stored())


def history_summary(spark, root):
    c = Context(spark, root)
    return rep.history_summary(c.t.tenants, c.stored())


def clients_summary(spark, root):
    c = Context(spark, root)
    return rep.clients_summary(c.t.tenants, c.stored(), c.t.model_registry)


def last_month(spark, root):
    c = Context(spark, root)
    return rep.last_month(c.t.tenants, c.t.ar_ledger)


def client_list(spark, root):
    c = Context(spark, root)
    return rep.client_list(c.t.tenants, c.t.ar_ledger, c.t.model_registry)


def latest_model(spark, root):
    return rep.latest_model(Context(spark, root).t.model_registry)


def month_index(spark, root):
    return rep.month_index(Context(spark, root).t.ar_ledger)


def recent_weights(spark, root):
    return rep.recent_weights(Context(spark, root).stored())


def customer_series(spark, root):
    return rep.customer_series(Context(spark, root).stored())


def month_snapshot(spark, root):
    return rep.month_snapshot(Context(spark, root).stored())


def aging_totals_rollup(spark, root):
    return rep.aging_totals_rollup(Context(spark, root).stored())


def customer_aliases(spark, root):
    c = Context(spark, root)
    return rep.customer_aliases(c.t.ar_ledger, c.corrections)


def _balances(c: Context) -> DataFrame:
    return ro.customer_balances(c.t.ar_ledger, c.corrections)


def roll_rates(spark, root):
    return ro.roll_rates(ro.pair_rolls(_balances(Context(spark, root))))


def roll_backtest(spark, root):
    return ro.roll_backtest(ro.pair_rolls(_balances(Context(spark, root))))


def collections_outlook(spark, root):
    balances = _balances(Context(spark, root))
    return ro.collections_outlook(balances, materialised(ro.roll_rates(ro.pair_rolls(balances)), "roll-rates"))


def forecast_accuracy(spark, root):
    c = Context(spark, root)
    return mt.forecast_accuracy(fc.approved_forecast(c.t.approvals), _balances(c), c.corrections)


# ---- training sets ---------------------------------------------------------------------------

def carry_labels(spark, root):
    return feat.carry_labels(Context(spark, root).training())


def next_month_targets(spark, root):
    return feat.next_month_targets(Context(spark, root).training())


def feature_enrich(spark, root):
    c = Context(spark, root)
    tr = c.training()
    return feat.feature_enrich(feat.carry_labels(tr), tr)


def season_features(spark, root):
    return feat.season_features(Context(spark, root).t.ar_ledger)


def chrono_split(spark, root):
    tr = Context(spark, root).training()
    return feat.chrono_split(feat.carry_labels(tr), feat.next_month_targets(tr))


def _carry_split(tr):
    return feat.month_split(feat.carry_labels(tr))


def name_tfidf(spark, root):
    return feat.name_tfidf(_carry_split(Context(spark, root).training()))


def numeric_scale(spark, root):
    tr = Context(spark, root).training()
    return feat.numeric_scale(_carry_split(tr), tr)


def carry_rate_report(spark, root):
    return feat.carry_rate_report(feat.carry_labels(Context(spark, root).training(), with_values=True))


# ---- approved forecasts and reconciliation ---------------------------------------------------



WIDE = ["approval_id", "line", "b0_30", "b31_60", "b61_90", "b90_plus"]


class Approved:
    """The newest approved forecasts with their derived control totals."""

    def __init__(self, c: Context):
        self.c = c
        self.f = fc.approved_forecast(c.t.approvals)
        self.targets = fc.column_targets(self.f)
        self.rt = rc.row_totals(self.f)

    def prior(self):
        return fc.approval_prior(self.f, self.c.stored())

    def caps(self):
        return fc.caps_attach(self.f, self.prior(), self.c.corrections)


def row_totals(spark, root):
    a = Approved(Context(spark, root))
    return a.rt.select(*WIDE, "b_current", "total")


def scale_columns(spark, root):
    a = Approved(Context(spark, root))
    return rc.scale_columns(a.rt, a.targets).select(*WIDE)


def _spread(a):
    return rc.spread_residual(rc.scale_columns(a.rt, a.targets), a.targets)


def spread_residual(spark, root):
    return _spread(Approved(Context(spark, root))).select(*WIDE)


def _trim(a):
    return rc.trim_excess(_spread(a), a.targets)


def trim_excess(spark, root):
    return _trim(Approved(Context(spark, root))).select(*WIDE)


def adjustment_row(spark, root):
    a = Approved(Context(spark, root))
    return rc.adjustment_row(_trim(a), a.targets)


def cap_redistribute(spark, root):
    a = Approved(Context(spark, root))
    return rc.cap_redistribute(a.rt, a.caps())


def fresh_sweep(spark, root):
    a = Approved(Context(spark, root))
    return rc.fresh_sweep(a.rt, a.caps(), a.targets)


def capped_rebalance(spark, root):
    a = Approved(Context(spark, root))
    return rc.capped_rebalance(a.rt, a.caps(), a.targets, use_total_cap=True).select(
        *WIDE, "b_current", "total", *[f"short_{c}" for c in rc.DRIFT_ORDER])


def unit_drift(spark, root):
    a = Approved(Context(spark, root))
    return rc.unit_drift(a.rt, a.caps(), a.targets).select(*WIDE)


def consolidate_small(spark, root):
    a = Approved(Context(spark, root))
    return rc.consolidate_small(a.f, max_small=25)


def caps_attach(spark, root):
    return Approved(Context(spark, root)).caps()


def new_row_rule(spark, root):
    c = Context(spark, root)
    a = Approved(c)
    return fc.new_row_rule(a.f, a.prior(), c.corrections)


def report_order(spark, root):
    c = Context(spark, root)
    a = Approved(c)
    return fc.report_order(a.f, a.prior(), c.corrections)


def gap_candidates(spark, root):
    c = Context(spark, root)
    a = Approved(c)
    return fc.gap_candidates(a.f, rep.customer_recency(c.training()), c.corrections)


def adjustment_candidate(spark, root):
    c = Context(spark, root)
    a = Approved(c)
    adjusted = rc.adjustment_row(_trim(a), a.targets)
    return fc.adjustment_candidate(a.f, a.prior(), c.stored(), adjusted, c.corrections)


def empty_bucket_repair(spark, root):
    return fc.empty_bucket_repair(Approved(Context(spark, root)).f)


def reconcile(spark, root):
    """Approved forecasts reconciled to their control totals, with the
    adjustment line, then checked column by column."""
    a = Approved(Context(spark, root))
    from agebook.plans.balance import reconcile_report
    rows, checks = reconcile_report(a.rt, a.targets, a.caps(), gid="approval_id", with_columns=True)
    side_output(spark, "reconcile_checks", checks)
    return rows


def approve_forecast(spark, root):
    """Approved rows; the stored ledger with them upserted (actual rows kept)
    and the tenants queued for retraining are written as side tables."""
    from agebook.sources.store import write_ledger

    c = Context(spark, root)
    approved = mg.approved_rows(c.t.approvals)
    merged = mg.apply_approvals(c.stored(), approved)
    write_ledger(merged, side_path(spark, "ledger_with_approvals"))
    side_output(spark, "retrain_queue", mg.retrain_queue(c.t.approvals))
    return approved


def report_json(spark, root):
    from agebook.sources.reports import report_records
    from agebook.sources.store import write_report_json

    records = report_records(fc.newest_approvals(Context(spark, root).t.approvals))
    write_report_json(records, side_path(spark, "report_json"))
    return records


def report_csv(spark, root):
    """Every newest approved forecast as report lines; they are also written as CSV files."""
    from agebook.sources.reports import csv_lines
    from agebook.sources.store import write_report_csv

    lines = csv_lines(fc.newest_approvals(Context(spark, root).t.approvals))
    write_report_csv(lines, side_path(spark, "report_csv"))
    return lines


# ---- forecast requests -----------------------------------------------------------------------

class Requests:
    """Validated forecast requests with their prior month."""

    def __init__(self, c: Context):
        self.c = c
        t = c.t
        self.validated = rq.request_validate(t.forecast_requests, t.tenants, t.model_registry, t.ar_ledger)
        self.valid = rq.valid_requests(t.forecast_requests, self.validated)
        self.resolved = rq.target_resolve(self.valid)
        self._prior = None

    def prior(self):
        if self._prior is None:
            self._prior, self.rejected = rq.prior_month(self.valid, self.c.stored())
        return self._prior

    def prior_p(self):
        return rq.prior_rows(self.prior())

    def split(self):
        return rq.entry_split(self.valid, self.prior(), self.c.corrections)

    def overrides(self):
        return pj.latest_entry_per_key(self.split().where("matched"))


def request_validate(spark, root):
    validated = Requests(Context(spark, root)).validated
    side_output(spark, "rejected_requests", validated.where(~F.col("valid")))
    return validated


def target_resolve(spark, root):
    return Requests(Context(spark, root)).resolved


def target_feasibility(spark, root):
    r = Requests(Context(spark, root))
    return pl.target_feasibility(r.resolved, r.prior())


def prior_month(spark, root):
    r = Requests(Context(spark, root))
    rows = r.prior()
    side_output(spark, "rejected_no_prior_month", r.rejected)
    return rows.select(*rq.PRIOR_COLS)


def entry_split(spark, root):
    return Requests(Context(spark, root)).split().drop("ckey")


def carry_score(spark, root):
    r = Requests(Context(spark, root))
    return rq.carry_score(r.prior(), r.valid)


PJ = ["request_id", "row_ord"]


def roll_forward(spark, root):
    return pj.roll_forward(Requests(Context(spark, root)).prior_p()).select(*PJ, *pj.NEW)


def _limited(r):
    # materialised: the hash-derived rates would otherwise be inlined into
    # every later filter and projection
    return cut_lineage(pj.carry_limits(pj.roll_forward(r.prior_p())))


def carry_limits(spark, root):
    return _limited(Requests(Context(spark, root))).select(*PJ, *pj.NEW)


def total_limit(spark, root):
    return pj.total_limit(_limited(Requests(Context(spark, root)))).select(*PJ, *pj.NEW)


def override_capped(spark, root):
    c = Context(spark, root)
    r = Requests(c)
    return pj.override_capped(_limited(r), r.overrides(), c.corrections).select(
        *PJ, "n0_30", "is_override", "protected_0_30")


def override_revive(spark, root):
    c = Context(spark, root)
    r = Requests(c)
    ov = r.overrides()
    remaining = pj.total_limit(pj.override_capped(_limited(r), ov, c.corrections))
    return pj.override_revive(pj.roll_forward(r.prior_p()), remaining, ov, c.corrections).select(
        *PJ, "description", *pj.NEW, "is_override", "protected_0_30")


def _shifted(r):
    return pj.shift_forward(r.prior_p(), r.resolved, rep.recent_weights(r.c.stored()))


def shift_forward(spark, root):
    return _shifted(Requests(Context(spark, root))).select(*PJ, "description", *pj.NEW)


def _exact(r):
    return pj.override_exact(_shifted(r), r.overrides(), r.c.corrections)


def override_exact(spark, root):
    return _exact(Requests(Context(spark, root))).select(*PJ, *pj.NEW, "is_override")


def entry_merge(spark, root):
    r = Requests(Context(spark, root))
    new = r.split().where(~F.col("matched"))
    return pj.entry_merge(_exact(r), new)


def target_check(spark, root):
    c = Context(spark, root)
    r = Requests(c)
    latest = fc.approved_forecast(c.t.approvals)
    req = r.valid.select("request_id", "client_id", "month")
    f = latest.join(req, ["client_id", "month"]).select("request_id", *rc.AGED)
    return rc.target_check(f, r.resolved)


# ---- workbook ingest ------------------------------------------------------------------------



class Upload:
    """Excel cells with their detected headers, roles and months."""

    def __init__(self, c: Context):
        self.c = c
        self.cells = ig.excel_cells(c.t.sheet_cells)
        self.headers = ig.header_detect(self.cells)
        self.months = ig.sheet_month(self.cells)

    def roles(self):
        return ig.column_roles(self.cells, self.headers)

    def standardized(self):
        return ip.standard_rows(self.cells)

    def filtered(self):
        return ig.total_derive(ig.row_filter(self.standardized()))


STD_COLS = ["upload_id", "sheet_idx", "row_idx", "month", "client_name", "description", "b_current", "b0_30",
            "b31_60", "b61_90", "b90_plus", "reported_total"]


def workbook_scan(spark, root):
    cells, rejected = ig.workbook_scan(Context(spark, root).t.sheet_cells)
    side_output(spark, "rejected_files", rejected)
    return cells


def header_detect(spark, root):
    return Upload(Context(spark, root)).headers


def header_reframe(spark, root):
    u = Upload(Context(spark, root))
    return ig.header_reframe(u.cells, u.headers)


def column_roles(spark, root):
    return Upload(Context(spark, root)).roles()


def sheet_month(spark, root):
    return Upload(Context(spark, root)).months


def amount_clean(spark, root):
    return ig.amount_clean(Context(spark, root).t.sheet_cells)


def ledger_standardize(spark, root):
    return Upload(Context(spark, root)).standardized().select(*STD_COLS)


def row_filter(spark, root):
    return ig.row_filter(Upload(Context(spark, root)).standardized()).select(
        "upload_id", "sheet_idx", "row_idx", "keep_upload", "keep_batch")


def total_derive(spark, root):
    return ig.total_derive(Upload(Context(spark, root)).standardized()).select(
        "upload_id", "sheet_idx", "row_idx", "total_upload", "total_batch")


def aging_reshape(spark, root):
    return ig.aging_reshape(Upload(Context(spark, root)).filtered())


def ingest_stats(spark, root):
    u = Upload(Context(spark, root))
    rows = materialised(u.filtered().select("upload_id", "sheet_idx", "description", "keep_upload"), "upload-rows")
    side_output(spark, "failed_workbooks", ig.failed_workbooks(u.cells, rows))
    return ig.ingest_stats(u.cells, u.headers, u.months, rows)


def upload_footing(spark, root):
    u = Upload(Context(spark, root))
    headers = materialised(u.headers, "sheet-headers")
    roles = materialised(ig.column_roles(u.cells, headers), "sheet-roles")
    rows = ig.row_filter(ig.ledger_standardize(u.cells, headers, roles, u.months))
    return ig.upload_footing(u.cells, roles, materialised(rows.select(*ig.ROW, "description", "keep_upload"), "upload-rows"))


def ledger_audit(spark, root):
    """Where the ledger differs from the uploads; uploaded tenant names that
    match no tenant are written as a side table."""
    c = Context(spark, root)
    u = Upload(c)
    resolved = mg.client_resolve(u.cells, c.t.tenants)
    side_output(spark, "unknown_tenants", resolved.where("matched_id is null").select("client_name"))
    times = u.cells.groupBy("upload_id").agg(F.max("uploaded_at").alias("uploaded_at"))
    rows = u.filtered().where("keep_upload").drop("uploaded_at").join(times, "upload_id")
    uploaded = materialised(au.uploaded_balances(rows, resolved, c.corrections), "uploaded-balances")
    return au.ledger_audit(uploaded, au.booked_balances(c.t.ar_ledger, c.corrections))


def client_resolve(spark, root):
    c = Context(spark, root)
    resolved = mg.client_resolve(c.t.sheet_cells, c.t.tenants)
    side_output(spark, "tenants", mg.register_tenants(resolved, c.t.tenants))
    return resolved


def batch_ingest(spark, root):
    c = Context(spark, root)
    return ig.batch_ingest(c.t.sheet_cells, c.corrections)


def export_text_ingest(spark, root):
    c = Context(spark, root)
    return ex.export_text_ingest(c.t.export_texts, c.corrections)


def record_import(spark, root):
    c = Context(spark, root)
    return ex.record_import(c.t.record_batches, c.corrections).drop("received_at")


def upsert_actuals(spark, root):
    """The merged ledger; it is also written as a ledger snapshot, with the
    touched and inserted key counts of every load."""
    from agebook.sources.store import write_ledger

    loads = mg.flat_loads(Context(spark, root).t.ar_ledger)
    merged = mg.upsert_actuals(loads)
    write_ledger(merged, side_path(spark, "ledger"))
    empty = loads.limit(0)
    side_output(spark, "load_counts", mg.load_counts(empty, loads))
    return merged


# ---- model quality ---------------------------------------------------------------------------



def carry_metrics(spark, root):
    tr = Context(spark, root).training()
    test = _carry_split(tr).where(F.col("split") == "test")
    labels = feat.carry_labels(tr)
    rows = test.select("client_id", "month", "description").join(labels, ["client_id", "month", "description"])
    return mt.carry_metrics(mt.stand_in_carry_score(rows))


def bucket_metrics(spark, root):
    tr = Context(spark, root).training()
    targets = feat.next_month_targets(tr)
    test = feat.month_split(targets).where(F.col("split") == "test")
    return mt.bucket_metrics(mt.stand_in_bucket_predictions(test))


# ---- streams ---------------------------------------------------------------------------------



def record_stream_upsert(spark, root):
    c = Context(spark, root)
    return su.record_stream_upsert(spark, root, c.t.typo_fixes)


def approval_stream_apply(spark, root):
    return su.approval_stream_apply(spark, root)


# ---- models ----------------------------------------------------------------------------------


def carry_train(spark, root):
    return tp.carry_train(Context(spark, root).training(), md.CARRY)


def carry_tune(spark, root):
    return tp.carry_tune(Context(spark, root).training(), md.CARRY_GRID)


def bucket_regress(spark, root):
    return tp.bucket_regress(Context(spark, root).training(), md.REGRESS)


def model_publish(spark, root):
    """The model registry with a new record for every tenant."""
    c = Context(spark, root)
    return tp.registered(c.t.model_registry, tp.publish(c.training(), md.CARRY, md.REGRESS))


def retrain_models(spark, root):
    """Retrain the tenants whose approvals ask for it, on the stored ledger
    with approved rows applied, and register the new models."""
    c = Context(spark, root)
    cols = ["client_id", "month", "description", *rep.BUCKETS, "total", "predicted"]
    ledger = mg.apply_approvals(stored_ledger(c.t.ar_ledger).select(*cols, "created_at", "approved_at"), mg.approved_rows(c.t.approvals).select(*cols, "approved_at"))
    training = training_ledger(ledger.select(*cols, "created_at"), c.corrections)
    records = tp.publish(training, md.CARRY, md.REGRESS, clients=mg.retrain_queue(c.t.approvals).where("retrain"))
    return tp.registered(c.t.model_registry, records)


# ---- forecasts -------------------------------------------------------------------------------



def gap_fill(spark, root):
    c = Context(spark, root)
    r = Requests(c)
    limited = pj.total_limit(_limited(r))
    cands = fp.request_candidates(limited, r.valid, rep.customer_recency(c.training()), c.corrections)
    return pj.gap_fill(limited, cands, r.resolved.join(r.prior().select("request_id").distinct(), "request_id", "left_semi"))


class Served:
    """Forecast requests served with the carry models of their tenants."""

    def __init__(self, c: Context):
        self.c, self.r = c, Requests(c)
        self.prior = materialised(self.r.prior(), "prior-month")
        self.training = c.training()
        forests, self.version = tp.publish_carry(self.training, md.CARRY)
        self.scores = materialised(tp.model_scores(self.prior, forests, c.corrections), "carry-scores")

    def report(self):
        """Rows and summary of all forecasts; requests that could not be served
        are written as a side table with the reason."""
        r, stored = self.r, self.c.stored()
        invalid = r.validated.where(~F.col("valid")).select("request_id", "reason").distinct()
        side_output(self.c.spark, "rejected_forecasts", invalid.unionByName(r.rejected))
        return fp.forecast_report(r.valid, r.resolved, self.prior, stored, rep.recent_weights(stored),
                                  rep.customer_recency(self.training), self.c.corrections, self.scores)


def model_forecast(spark, root):
    """Every prior-month customer's chance to still owe, by the tenant's published
    model; the forecasts that follow from it are written as a side table."""
    served = Served(Context(spark, root))
    side_output(spark, "model_forecast_rows", served.report()[0])
    scores = served.prior.join(served.r.valid.select("request_id", "threshold"), "request_id").join(served.scores, ["request_id", "row_ord"], "left")
    return scores.select("request_id", "row_ord", "description", F.when(F.col("carry_proba").isNotNull(), served.version).alias("model_version"),
                         "carry_proba", (F.col("carry_proba") >= F.col("threshold")).alias("carried"))


def forecast_report(spark, root):
    return Served(Context(spark, root)).report()[0]


def forecast_summary(spark, root):
    """How far each served forecast meets its requested totals."""
    return Served(Context(spark, root)).report()[1]


def generate_month(spark, root):
    c = Context(spark, root)
    return fp.generate_month(c.stored(), rep.customer_recency(c.training()), c.corrections)


# ---- names and upload plans ------------------------------------------------------------------



def name_clean(spark, root):
    c = Context(spark, root)
    names = c.t.ar_ledger.select("description").distinct()
    return c.corrections.clean(names, "description", "clean")


def match_keys(spark, root):
    c = Context(spark, root)
    names = c.corrections.clean(c.t.ar_ledger.select("description").distinct(), "description", "_c")
    return names.select("description", plain_key(F.col("description")).alias("plain_key"),
                        F.lower("_c").alias("clean_key"), loose_key(F.col("description")).alias("loose_key"))


def upload_ingest(spark, root):
    """The ledger with every uploaded workbook booked; workbooks that failed and
    the tenant table with newly registered tenants are written as side tables."""
    c = Context(spark, root)
    ledger, failed, tenants = ip.upload_ingest(c.t.sheet_cells, c.t.tenants, c.t.ar_ledger)
    side_output(spark, "failed_workbooks", failed)
    side_output(spark, "tenants", tenants)
    return ledger


def upload_stream_ingest(spark, root):
    c = Context(spark, root)
    return ip.upload_stream_ingest(spark, root, c.t.tenants, c.t.ar_ledger)
