-- Calendar features of every ledger row with a valid month.
SELECT client_id, CAST(month || '-01' AS DATE) AS month, description,
       CAST(substr(month, 1, 4) AS INTEGER) AS year, CAST(substr(month, 6, 2) AS INTEGER) AS month_num,
       sin(2 * pi() * (CAST(substr(month, 6, 2) AS INTEGER) - 1) / 12.0) AS month_sin,
       cos(2 * pi() * (CAST(substr(month, 6, 2) AS INTEGER) - 1) / 12.0) AS month_cos
FROM ar_ledger WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
