-- Per tenant: latest month of any kind and latest month of actuals.
WITH R AS (SELECT client_id, CAST(month || '-01' AS DATE) AS month, predicted FROM ar_ledger
           WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'))
SELECT t.client_id, max(r.month) AS last_any, max(r.month) FILTER (WHERE NOT r.predicted) AS last_actual
FROM tenants t LEFT JOIN R r USING (client_id) GROUP BY t.client_id
