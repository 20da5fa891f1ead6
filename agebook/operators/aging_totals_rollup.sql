-- Actual bucket sums per tenant and month, tenant subtotals and a grand total.
WITH scan AS (
  SELECT client_id, CAST(month || '-01' AS DATE) AS month, description,
         coalesce(aging."current", 0) AS b_current, coalesce(aging."0_30", 0) AS b0_30,
         coalesce(aging."31_60", 0) AS b31_60, coalesce(aging."61_90", 0) AS b61_90,
         coalesce(aging."90_plus", 0) AS b90_plus, total, predicted, created_at,
         model_version, approved_at, approved_by
  FROM ar_ledger WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
), L AS (
  SELECT * FROM scan
  QUALIFY row_number() OVER (PARTITION BY client_id, month, description
                             ORDER BY created_at DESC, total DESC, b_current DESC, b0_30 DESC, b31_60 DESC,
                                      b61_90 DESC, b90_plus DESC) = 1
)
SELECT CASE grouping(client_id, month) WHEN 0 THEN 'month' WHEN 1 THEN 'client' ELSE 'all' END AS level,
       client_id, month, count(*) AS n_rows, sum(b_current) AS b_current, sum(b0_30) AS b0_30,
       sum(b31_60) AS b31_60, sum(b61_90) AS b61_90, sum(b90_plus) AS b90_plus, sum(total) AS total
FROM L WHERE NOT predicted GROUP BY ROLLUP (client_id, month)
