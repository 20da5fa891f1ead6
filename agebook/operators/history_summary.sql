-- Per tenant: months and record counts, first and last month; zeros for tenants without rows.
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
),
A AS (SELECT client_id, count(DISTINCT month) AS months, count(*) AS records,
             count(*) FILTER (WHERE NOT predicted) AS actual_records,
             count(*) FILTER (WHERE predicted) AS predicted_records, min(month) AS first_month,
             max(month) AS last_month
      FROM L GROUP BY client_id)
SELECT t.client_id, coalesce(months, 0) AS months, coalesce(records, 0) AS records,
       coalesce(actual_records, 0) AS actual_records, coalesce(predicted_records, 0) AS predicted_records,
       first_month, last_month
FROM tenants t LEFT JOIN A USING (client_id)
