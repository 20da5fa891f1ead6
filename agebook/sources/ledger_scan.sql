-- Flat typed ledger rows with valid months; missing buckets read as 0.
SELECT client_id, CAST(month || '-01' AS DATE) AS month, description,
       coalesce(aging."current", 0) AS b_current, coalesce(aging."0_30", 0) AS b0_30,
       coalesce(aging."31_60", 0) AS b31_60, coalesce(aging."61_90", 0) AS b61_90,
       coalesce(aging."90_plus", 0) AS b90_plus, total, predicted, created_at
FROM ar_ledger WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
