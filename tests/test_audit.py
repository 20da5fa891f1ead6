"""The ledger against uploads, on rows made up for the test."""

import datetime as dt

from agebook.functions.names import Corrections
from agebook.operators import audit

DAY = dt.datetime(2024, 1, 1)
MONTH = dt.date(2024, 1, 1)


def test_customers_are_missing_extra_changed_or_the_same(spark):
    rows = [  # upload, sheet, row, tenant, name, current and time of the upload
        (1, 0, 1, "T", "Acme", 5, 1), (1, 0, 2, "T", "Old", 7, 1), (2, 0, 1, "T", "Acme", 1, 2), (2, 0, 2, "T", "Acme", 2, 2), (2, 1, 1, "T", "ACME", 3, 2),
        (2, 0, 3, "T", "New", 4, 2), (2, 0, 4, "T", "Off", 9, 2), (3, 0, 1, "Nobody", "Acme", 1, 3),
    ]
    uploads = spark.createDataFrame([(u, s, r, t, MONTH, n, b, 0, 0, 0, 0, DAY + dt.timedelta(at)) for u, s, r, t, n, b, at in rows],
                                    "upload_id long, sheet_idx int, row_idx int, client_name string, month date, description string, "
                                    "b_current long, b0_30 long, b31_60 long, b61_90 long, b90_plus long, uploaded_at timestamp")
    resolved = spark.createDataFrame([("T", "c"), ("Nobody", None)], "client_name string, matched_id string")
    ledger = [("2024-01", "acme", 5.4), ("2024-01", "Old", 7.0), ("2024-01", "Off", 8.0), ("2024-01", "Extra", 2.5), ("2024-02", "Later", 1.0)]
    stored = spark.createDataFrame([("c", m, n, (a, None, None, None, None), a, False, DAY) for m, n, a in ledger],
                                   "client_id string, month string, description string, "
                                   "aging struct<current: double, `0_30`: double, `31_60`: double, `61_90`: double, `90_plus`: double>, total double, predicted boolean, created_at timestamp")
    corr = Corrections(spark.createDataFrame([], "wrong string, correct string"))
    found = audit.ledger_audit(audit.uploaded_balances(uploads, resolved, corr), audit.booked_balances(stored, corr)).collect()
    assert {r.clean_key: (r.status, r.uploaded, r.stored) for r in found} == {
        "acme": ("same", 5, 5), "old": ("same", 7, 7), "off": ("changed", 9, 8), "new": ("missing", 4, None), "extra": ("extra", None, 2)}
