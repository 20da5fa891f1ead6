-- Stored rows of the calendar month before each valid request's target, numbered by load time then name.
WITH M AS (SELECT * FROM model_registry
           QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY created_at DESC, model_id DESC) = 1),
V AS (
  SELECT r.*,
    CASE WHEN NOT coalesce(regexp_full_match(r.target_month, '[0-9]{4}-(0?[1-9]|1[0-2])'), false) THEN 'bad_month'
         WHEN NOT coalesce(r.target_total > 0 AND NOT isnan(r.target_total), false) THEN 'bad_total'
         WHEN r.carry_threshold IS NOT NULL AND NOT (r.carry_threshold BETWEEN 0 AND 1) THEN 'bad_threshold'
         WHEN r.client_id NOT IN (SELECT client_id FROM tenants) THEN 'unknown_client'
         WHEN NOT coalesce((SELECT m.classifier_path IS NOT NULL AND m.regressor_path IS NOT NULL
                                   AND m.classifier_path <> '' AND m.regressor_path <> ''
                            FROM M m WHERE m.client_id = r.client_id), false) THEN 'no_model'
         WHEN r.client_id NOT IN (SELECT client_id FROM ar_ledger) THEN 'no_data'
    END AS reason,
    CASE WHEN regexp_full_match(r.target_month, '[0-9]{4}-(0?[1-9]|1[0-2])')
         THEN make_date(CAST(substr(r.target_month, 1, 4) AS INTEGER),
                        CAST(split_part(r.target_month, '-', 2) AS INTEGER), 1) END AS month,
    coalesce(r.carry_threshold, 0.2) AS threshold
  FROM forecast_requests r
),
scan AS (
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
P AS (SELECT v.request_id, v.client_id, v.month AS target_month, l.*
      FROM V v JOIN L l ON l.client_id = v.client_id AND l.month = CAST(v.month - INTERVAL 1 MONTH AS DATE)
      WHERE v.reason IS NULL),
Q AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY created_at, description COLLATE C)
                     AS INTEGER) AS row_ord FROM P)
SELECT request_id, row_ord, description, b_current, b0_30, b31_60, b61_90, b90_plus, total, predicted FROM Q
