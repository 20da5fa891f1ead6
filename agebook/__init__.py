"""agebook: accounts-receivable aging analytics on Spark.

The library turns monthly aging workbooks into a clean customer-balance
ledger, reports on its history, learns which balances carry into the next
month, projects next-month scenarios and reconciles them to control totals.
Every step is a DataFrame transformation that serves all tenants at once.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
