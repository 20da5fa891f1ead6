"""Readers and writers: parquet tables, the stored ledger, workbooks,
export texts, JSON records and report files."""
