-- Zero-based position of each distinct month within its tenant.
WITH M AS (SELECT DISTINCT client_id, CAST(month || '-01' AS DATE) AS month FROM ar_ledger
           WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'))
SELECT client_id, month, CAST(dense_rank() OVER (PARTITION BY client_id ORDER BY month) - 1 AS INTEGER) AS month_idx
FROM M
