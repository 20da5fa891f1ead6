-- Each customer's actual months in order.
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
SELECT client_id, description, month,
       CAST(row_number() OVER (PARTITION BY client_id, description ORDER BY month) AS INTEGER) AS seq,
       b0_30, b31_60, b61_90, b90_plus, total
FROM L WHERE NOT predicted
