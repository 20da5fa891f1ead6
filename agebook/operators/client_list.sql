-- Every tenant with its latest predicted month and newest model version.
WITH P AS (SELECT client_id, max(CAST(month || '-01' AS DATE)) AS m FROM ar_ledger
           WHERE predicted AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY client_id),
M AS (SELECT client_id, version FROM model_registry
      QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY created_at DESC, model_id DESC) = 1)
SELECT t.client_id, t.name, t.created_at, P.m AS latest_predicted_month, M.client_id IS NOT NULL AS has_model,
       M.version AS model_version
FROM tenants t LEFT JOIN P USING (client_id) LEFT JOIN M USING (client_id)
