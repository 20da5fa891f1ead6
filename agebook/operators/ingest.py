"""Workbook ingest: decoded sheet cells -> one clean ledger row per customer.

Cells arrive in long form (one row per cell), so differently shaped sheets
share one schema and every step is a set operation: header rows are found by
aggregating flags per row and then per sheet, columns get their roles from
the header cells, and each body row is assembled by conditional aggregation
over its cells. Work is keyed by (upload_id, sheet_idx), which spreads evenly
even when one tenant uploads a large share of all files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agebook.functions import labels as lb
from agebook.functions.amounts import batch_amount, positive, upload_amount, whole_units
from agebook.functions.months import batch_sheet_month, month_text, upload_sheet_month
from agebook.functions.names import Corrections
from agebook.functions.text import is_blank, strip
from agebook.sources.ledger import BUCKETS
from agebook.sources.store import materialised

EXCEL_PATH = r"(?i)\.(xlsx|xlsm|xls)$"
CELL_KEY = ["upload_id", "sheet_idx", "row_idx", "col_idx"]
SHEET = ["upload_id", "sheet_idx"]
ROW = ["upload_id", "sheet_idx", "row_idx"]
HEADER_SCAN_ROWS = 40
SUMMARY_NAMES = ["total", "totals", "subtotal", "sub total", "grand total"]


def excel_cells(cells: DataFrame) -> DataFrame:
    """Cells of Excel files. Repeats stay, as most steps take a minimum or
    maximum of a row or sheet, which copies do not change."""
    return cells.where(F.col("path").rlike(EXCEL_PATH))


def workbook_scan(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of Excel files, each cell once; and the rejected files with their
    extension. Copies of a cell share its key. Cells are first dealt by sheet:
    neighbours stay together, so that their long paths compress well."""
    accepted = excel_cells(cells).repartition(*SHEET).dropDuplicates(CELL_KEY)
    rejected = cells.where(~F.col("path").rlike(EXCEL_PATH)).select("path").distinct().select(
        "path", F.lower(F.regexp_extract("path", r"(\.[^./]*)$", 1)).alias("extension"))
    return accepted, rejected


def _row_bits(condition: Column, rows: int) -> Column:
    """A number whose bit r is set if ``condition`` holds for a cell of row r, for the first rows of a sheet."""
    return F.bit_or(F.when(F.col("row_idx").between(0, rows - 1) & condition, F.expr("shiftleft(1L, row_idx)")))


def _first_row(bits: Column) -> Column:
    """The least row whose bit is set, null if there is none."""
    return F.when(bits != 0, F.bit_count(bits.bitwiseAND(-bits) - 1))


def header_detect(cells: DataFrame) -> DataFrame:
    """Header row of each sheet (upload dialect): the first of the first 40
    rows holding a name synonym and a bucket or total label; else the first
    row with a cell equal to 'description'; else the first non-blank row."""
    label, r = F.col("_l"), F.col("row_idx")
    sheets = cells.select(*SHEET, "row_idx", lb.normalise_label(F.col("value")).alias("_l")).groupBy(*SHEET).agg(
        _row_bits(label.isin(lb.NAME_SYNONYMS), HEADER_SCAN_ROWS).alias("_name"),
        _row_bits(label.rlike(lb.HEADER_MARK), HEADER_SCAN_ROWS).alias("_mark"),
        F.min(F.when(label == "description", r)).alias("_desc"),
        F.min(F.when(label != "", r)).alias("_filled"),
    )
    both = F.col("_name").bitwiseAND(F.col("_mark"))
    return sheets.select(*SHEET, F.coalesce(_first_row(both), "_desc", "_filled").alias("header_row")).where(
        F.col("header_row").isNotNull())


def _with_sheet(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Cells with what is known of their sheet. Cells are dealt by sheet, so
    that grouping them by row or sheet afterwards moves them no more."""
    return cells.join(sheets.hint("shuffle_hash"), SHEET)


def header_reframe(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Body cells (below the header, non-blank) named by their header label;
    repeats become x, x.1, x.2 in column order; a blank header is col_<idx>."""
    r, filled = F.col("row_idx"), ~is_blank(F.col("value"))
    at_header = r == F.col("header_row")
    named = _with_sheet(cells.select(*CELL_KEY, "value"), headers).where(at_header | (filled & (r > F.col("header_row"))))
    cols = named.groupBy(*SHEET, "col_idx").agg(F.max(F.when(at_header & filled, strip(F.col("value")))).alias("_h"))
    cols = cols.withColumn("_base", F.coalesce("_h", F.concat(F.lit("col_"), F.col("col_idx").cast("string"))))
    w = Window.partitionBy(*SHEET, "_base").orderBy("col_idx")
    k = F.row_number().over(w) - 1
    cols = cols.withColumn("label", F.when(k == 0, F.col("_base")).otherwise(F.concat_ws(".", "_base", k.cast("string"))))
    labels = cols.groupBy(*SHEET).agg(F.map_from_entries(F.collect_list(F.struct("col_idx", "label"))).alias("_labels"))
    body = _with_sheet(cells.select(*CELL_KEY, "value"), headers).where(filled & (r > F.col("header_row")))
    body = body.dropDuplicates(CELL_KEY).join(labels.hint("shuffle_hash"), SHEET)
    return body.select(*CELL_KEY, F.col("_labels")[F.col("col_idx")].alias("label"), "value")


def column_roles(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Columns holding the name, the five buckets and the total (upload
    dialect); the leftmost matching header wins."""
    at_header = F.when(F.col("row_idx") == F.col("header_row"), lb.normalise_label(F.col("value")))
    head = _with_sheet(cells.select(*CELL_KEY, "value"), headers).select(*SHEET, "col_idx", at_header.alias("_l"))
    c = F.col("col_idx")
    label = F.col("_l")
    roles = [F.min(F.when(label.isin(lb.NAME_SYNONYMS), c)).alias("_name")]
    roles += [F.min(F.when(label.rlike(p), c)).alias(name) for name, p in lb.ROLE_PATTERNS.items()]
    fallback = (label != "") & ~label.rlike("[0-9]") & ~label.isin("total", "balance", "amount")
    roles.append(F.min(F.when(fallback, c)).alias("_fallback"))
    per = head.groupBy(*SHEET).agg(*roles, F.min(c).alias("_left"))
    return per.select(
        *SHEET, F.coalesce("_name", "_fallback", "_left").cast("int").alias("name_col"),
        *[F.col(n).cast("int") for n in lb.ROLE_PATTERNS],
    )


def _about(cells: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """What most cells of a sheet or file say in ``columns``. Cells are counted
    by hashing, so that only one short row of each goes on and is sorted."""
    counted = cells.groupBy(*keys, *columns).agg(F.count("*").alias("_n"))
    most = F.max_by(F.struct(*columns), F.struct("_n", *columns))
    return counted.groupBy(*keys).agg(most.alias("_v")).select(*keys, "_v.*")


def _sheet_names(cells: DataFrame) -> DataFrame:
    return _about(cells, SHEET, "sheet")


def sheet_month(cells: DataFrame) -> DataFrame:
    """Month of every sheet from its name (null when the name gives none)."""
    return _sheet_names(cells).withColumn("month", upload_sheet_month(F.col("sheet")))


def amount_clean(cells: DataFrame) -> DataFrame:
    """Both dialects' reading of every distinct cell text."""
    v = cells.select("value").where(F.col("value").isNotNull()).distinct()
    return v.select("value", upload_amount(F.col("value")).alias("upload_amount"),
                    batch_amount(F.col("value")).alias("batch_amount"))


def _sheet_files(cells: DataFrame) -> DataFrame:
    """The tenant, upload time and path of every sheet."""
    return _about(cells, SHEET, "client_name", "uploaded_at", "path")


AMOUNT_ROLES = list(lb.ROLE_PATTERNS)


def _amount_rows(cells: DataFrame, sheets: DataFrame, amount: Callable[[Column], Column], *more: Column) -> DataFrame:
    """Each row below its sheet's header with the amount of every role's column; ``more`` are further aggregates."""
    body = _with_sheet(cells.select(*CELL_KEY, "value"), sheets).where(F.col("row_idx") > F.col("header_row"))
    at = F.when(F.col("col_idx").isin(*[F.col(c) for c in AMOUNT_ROLES]), amount(F.col("value")))
    return body.withColumn("_amount", at).groupBy(*ROW).agg(
        *[F.max(F.when(F.col("col_idx") == F.col(c), F.col("_amount"))).alias(c.removesuffix("_col")) for c in AMOUNT_ROLES], *more)


def _name_cell() -> Column:
    return F.max(F.when(F.col("col_idx") == F.col("name_col"), F.col("value"))).alias("_name")


def ledger_standardize(cells: DataFrame, headers: DataFrame, roles: DataFrame, months: DataFrame) -> DataFrame:
    """One canonical row per body row of each dated sheet: trimmed name and
    half-to-even rounded amounts (0 when missing); ``reported_total`` is null
    when the sheet has no total column."""
    dated = months.where(F.col("month").isNotNull()).select(*SHEET, "month")
    sheets = headers.join(roles, SHEET).join(dated, SHEET)
    rows = _amount_rows(cells, sheets, upload_amount, F.bool_or(~is_blank(F.col("value"))).alias("_filled"), _name_cell(),
                        F.bool_or(F.col("total_col").isNotNull()).alias("_has_total"))
    about = dated.join(_sheet_files(cells), SHEET)
    units = {c: F.coalesce(whole_units(F.col(c)), F.lit(0)) for c in ["current", "b0_30", "b31_60", "b61_90", "b90_plus", "total"]}
    return rows.where("_filled").join(about.hint("shuffle_hash"), SHEET).select(
        *ROW, "month", "client_name",
        F.when(~is_blank(F.col("_name")), strip(F.col("_name"))).alias("description"),
        units["current"].alias("b_current"), *[units[b].alias(b) for b in ["b0_30", "b31_60", "b61_90", "b90_plus"]],
        F.when(F.col("_has_total"), units["total"]).cast("long").alias("reported_total"),
        "uploaded_at", "path",
    )


def _five() -> Column:
    return F.col("b_current") + F.col("b0_30") + F.col("b31_60") + F.col("b61_90") + F.col("b90_plus")


def row_filter(std: DataFrame) -> DataFrame:
    """Which standardized rows are customers, under both dialects."""
    d = F.lower(strip(F.col("description")))
    blank = is_blank(F.col("description"))
    keep_upload = ~blank & ~F.coalesce(d.isin(SUMMARY_NAMES), F.lit(False))
    keep_batch = ~blank & ~d.startswith("description") & ~d.contains("total") & (
        (F.col("b_current") != 0) | (F.col("b0_30") != 0) | (F.col("b31_60") != 0) | (F.col("b61_90") != 0)
        | (F.col("b90_plus") != 0))
    return std.withColumn("keep_upload", F.coalesce(keep_upload, F.lit(False))).withColumn(
        "keep_batch", F.coalesce(keep_batch, F.lit(False)))


def total_derive(std: DataFrame) -> DataFrame:
    """Row totals: upload trusts a total column; batch trusts only a positive
    total; otherwise the five buckets are summed."""
    rt = F.col("reported_total")
    return std.withColumn("total_upload", F.when(rt.isNotNull(), rt).otherwise(_five())).withColumn(
        "total_batch", F.when(rt > 0, rt).otherwise(_five()))


def aging_reshape(rows: DataFrame) -> DataFrame:
    """Kept upload rows as stored ledger documents with a nested aging record."""
    aging = F.struct(*[F.col(b).cast("double").alias(n) for b, n in
                       zip(BUCKETS, ["current", "0_30", "31_60", "61_90", "90_plus"])])
    return rows.where("keep_upload").select(
        *ROW, "client_name", month_text(F.col("month")).alias("month"), "description", aging.alias("aging"),
        F.col("total_upload").cast("double").alias("total"), F.lit(False).alias("predicted"),
        F.col("uploaded_at").alias("created_at"),
    )


def _workbooks(cells: DataFrame) -> DataFrame:
    return _about(cells, ["upload_id"], "path", "client_name")


def ingest_stats(cells: DataFrame, headers: DataFrame, months: DataFrame, filtered: DataFrame) -> DataFrame:
    """Per workbook with a dated, headed sheet: sheets with body rows, body
    rows, rows kept, and rows dropped as blank or as summary lines."""
    dated = headers.join(months.where(F.col("month").isNotNull()).select(*SHEET), SHEET)
    files = _workbooks(cells)
    base = dated.select("upload_id").distinct().join(files, "upload_id")
    blank = is_blank(F.col("description"))
    sheets = filtered.groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("body_rows"),
        F.count_if(F.col("keep_upload")).alias("kept"),
        F.count_if(blank).alias("dropped_blank"),
        F.count_if(~blank & ~F.col("keep_upload")).alias("dropped_summary"),
    )
    stats = sheets.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("sheets"),
        *[F.sum(c).alias(c) for c in ["body_rows", "kept", "dropped_blank", "dropped_summary"]],
    )
    out = base.join(stats, "upload_id", "left")
    return out.select(
        "upload_id", "path", "client_name", F.coalesce("sheets", F.lit(0)).cast("int").alias("sheets"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["body_rows", "kept", "dropped_blank",
                                                                 "dropped_summary"]],
    )


FOOTED = {"current": "current_col", "0_30": "b0_30_col", "31_60": "b31_60_col", "61_90": "b61_90_col", "90_plus": "b90_plus_col", "total": "total_col"}


def upload_footing(cells: DataFrame, roles: DataFrame, filtered: DataFrame) -> DataFrame:
    """Each amount column of a sheet: its last total row against the sum of the customer rows.

    ``stated`` is null where the sheet has no total row or no amount there; a
    column foots if the two differ by 1 at most.
    """
    def amount(value):
        x = upload_amount(value)
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x)

    named = F.lower(strip(F.regexp_replace(F.col("description"), ":$", ""))).isin(SUMMARY_NAMES)
    columns = {part: c.removesuffix("_col") for part, c in FOOTED.items()}
    amounts = materialised(_amount_rows(cells, roles.withColumn("header_row", F.lit(-1)), amount), "sheet-amounts")
    rows = filtered.select(*ROW, "keep_upload", named.alias("_named")).join(amounts, ROW, "left")
    last = F.max(F.when(F.col("_named"), F.struct("row_idx", *columns.values())))
    sheets = rows.groupBy(*SHEET).agg(F.count_if("keep_upload").alias("customers"), last.alias("_last"),
                                      *[F.sum(F.when(F.col("keep_upload"), F.col(c))).alias(c) for c in columns.values()])
    parts = F.array(*[F.struct(F.lit(part).alias("part"), F.col(FOOTED[part]).alias("col_idx"), F.col(f"_last.{c}").alias("stated"),
                               F.coalesce(c, F.lit(0.0)).alias("summed")) for part, c in columns.items()])
    out = roles.join(sheets, SHEET).select(*SHEET, "customers", F.explode(F.filter(parts, lambda x: x["col_idx"].isNotNull())).alias("_p"))
    out = out.select(*SHEET, "customers", "_p.*").withColumn("diff", F.round(F.col("summed") - F.col("stated"), 2))
    return out.select(*SHEET, "part", "customers", "stated", "summed", "diff", (F.abs("diff") <= 1).alias("foots"))


def failed_workbooks(cells: DataFrame, filtered: DataFrame) -> DataFrame:
    """Accepted workbooks that yield no customer rows at all, dated or not, with the reason."""
    files = _workbooks(cells)
    kept = filtered.where("keep_upload").select("upload_id").distinct()
    return files.join(kept, "upload_id", "left_anti").withColumn("reason", F.lit("no_rows"))


# ---- batch dialect ---------------------------------------------------------------------------

BATCH_EXACT_ROWS = 15
BATCH_LOOSE_ROWS = 20


def batch_headers(cells: DataFrame) -> DataFrame:
    """Batch header row: within 15 rows, cells equal to 'description' and
    'current'; else within 20 rows, a cell containing 'description'."""
    v, r = F.col("_l"), F.col("row_idx")
    sheets = cells.select(*SHEET, "row_idx", F.lower(strip(F.coalesce("value", F.lit("")))).alias("_l")).groupBy(*SHEET).agg(
        _row_bits(v == "description", BATCH_EXACT_ROWS).alias("_desc"),
        _row_bits(v == "current", BATCH_EXACT_ROWS).alias("_current"),
        F.min(F.when((r < BATCH_LOOSE_ROWS) & v.contains("description"), r)).alias("_loose"),
    )
    both = F.col("_desc").bitwiseAND(F.col("_current"))
    return sheets.select(*SHEET, F.coalesce(_first_row(both), "_loose").alias("header_row")).where(F.col("header_row").isNotNull())


def batch_roles(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Batch column roles: the leftmost header containing one of the role's
    substrings. Sheets without a name or current column are skipped."""
    head = _with_sheet(cells.select(*CELL_KEY, "value"), headers).where(F.col("row_idx") == F.col("header_row"))
    head = head.select(*SHEET, "col_idx", F.lower(strip(F.coalesce("value", F.lit("")))).alias("_l"))
    aggs = []
    for role, subs in lb.BATCH_SUBSTRINGS.items():
        hit = F.lit(False)
        for s in subs:
            hit = hit | F.col("_l").contains(s)
        aggs.append(F.min(F.when(hit, F.col("col_idx"))).cast("int").alias(role))
    return head.groupBy(*SHEET).agg(*aggs).where(F.col("name_col").isNotNull() & F.col("current_col").isNotNull())


def batch_ingest(cells: DataFrame, corr: Corrections) -> DataFrame:
    """Ledger rows under the batch dialect: substring headers, strict sheet
    months, strict amounts, summary rows dropped and names typo-fixed."""
    accepted = excel_cells(cells)
    headers = materialised(batch_headers(accepted), "batch-headers")
    roles = batch_roles(accepted, headers)
    months = _sheet_names(accepted).select(*SHEET, batch_sheet_month(F.col("sheet")).alias("month")).where(F.col("month").isNotNull())
    sheets = materialised(headers.join(roles, SHEET).join(months, SHEET).join(_sheet_files(accepted), SHEET), "batch-sheets")
    columns = sheets.select(*SHEET, "header_row", "name_col", *AMOUNT_ROLES)
    rows = _amount_rows(accepted, columns, batch_amount, _name_cell(), F.bool_or(F.col("total_col").isNotNull()).alias("_has_total"))
    rows = rows.withColumnsRenamed({"current": "b_current", "total": "_total"})
    rows = rows.withColumns({b: F.coalesce(b, F.lit(0.0)) for b in BUCKETS})
    agg = rows.join(sheets.select(*SHEET, "month", "client_name", "uploaded_at").hint("shuffle_hash"), SHEET)
    d = F.lower(strip(F.coalesce("_name", F.lit(""))))
    five = _five()
    kept = agg.where((d != "") & ~d.startswith("description") & ~d.contains("total") & (
        (F.col("b_current") != 0) | (F.col("b0_30") != 0) | (F.col("b31_60") != 0) | (F.col("b61_90") != 0)
        | (F.col("b90_plus") != 0)))
    total = F.when(F.col("_has_total"), F.coalesce("_total", F.lit(0.0))).otherwise(five)
    kept = kept.withColumn("total", F.when(positive(total), total).otherwise(five))
    kept = corr.clean(kept.withColumn("_raw", strip(F.col("_name"))), "_raw", "description")
    return kept.select(*ROW, "client_name", "month", "description", *BUCKETS, "total", "uploaded_at")
