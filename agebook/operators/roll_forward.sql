-- Each prior balance aged one bucket with hash-derived roll, retention and loss rates.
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
, R AS (
  SELECT request_id, row_ord, client_id, target_month, description, b_current AS pc, b0_30 AS p0, b31_60 AS p1,
         b61_90 AS p2, b90_plus AS p3, total AS pt FROM Q
), V0 AS (
  SELECT request_id, row_ord, pc, p0, p1,
         pc * (0.6 + (0.8 - 0.6) * CAST(('0x' || substr(md5('42|' || client_id || '|' || strftime(target_month, '%Y-%m') || '|' || description || '|' || 'r0'), 1, 8)) AS UBIGINT) / 4294967296.0) AS v0, p0 * (0.6 + (0.8 - 0.6) * CAST(('0x' || substr(md5('42|' || client_id || '|' || strftime(target_month, '%Y-%m') || '|' || description || '|' || 'r1'), 1, 8)) AS UBIGINT) / 4294967296.0) AS v1, p1 * (0.6 + (0.8 - 0.6) * CAST(('0x' || substr(md5('42|' || client_id || '|' || strftime(target_month, '%Y-%m') || '|' || description || '|' || 'r2'), 1, 8)) AS UBIGINT) / 4294967296.0) AS v2,
         p2 * (0.5 + (0.7 - 0.5) * CAST(('0x' || substr(md5('42|' || client_id || '|' || strftime(target_month, '%Y-%m') || '|' || description || '|' || 'r3'), 1, 8)) AS UBIGINT) / 4294967296.0) + p3 * CASE WHEN pt < 1000 THEN (0.7 + (0.9 - 0.7) * CAST(('0x' || substr(md5('42|' || client_id || '|' || strftime(target_month, '%Y-%m') || '|' || description || '|' || 'ret'), 1, 8)) AS UBIGINT) / 4294967296.0) ELSE (0.8 + (0.95 - 0.8) * CAST(('0x' || substr(md5('42|' || client_id || '|' || strftime(target_month, '%Y-%m') || '|' || description || '|' || 'ret'), 1, 8)) AS UBIGINT) / 4294967296.0) END AS v3,
         (0.05 + (0.1 - 0.05) * CAST(('0x' || substr(md5('42|' || client_id || '|' || strftime(target_month, '%Y-%m') || '|' || description || '|' || 'l0'), 1, 8)) AS UBIGINT) / 4294967296.0) AS l0, (0.05 + (0.1 - 0.05) * CAST(('0x' || substr(md5('42|' || client_id || '|' || strftime(target_month, '%Y-%m') || '|' || description || '|' || 'l1'), 1, 8)) AS UBIGINT) / 4294967296.0) AS l1, (0.05 + (0.1 - 0.05) * CAST(('0x' || substr(md5('42|' || client_id || '|' || strftime(target_month, '%Y-%m') || '|' || description || '|' || 'l2'), 1, 8)) AS UBIGINT) / 4294967296.0) AS l2, (0.05 + (0.1 - 0.05) * CAST(('0x' || substr(md5('42|' || client_id || '|' || strftime(target_month, '%Y-%m') || '|' || description || '|' || 'l3'), 1, 8)) AS UBIGINT) / 4294967296.0) AS l3
  FROM R
), V1 AS (
  SELECT request_id, row_ord,
         least(CASE WHEN v0 > 0 THEN v0 * (1 - l0) ELSE v0 END, pc * 0.8) AS w0,
         least(CASE WHEN v1 > 0 THEN v1 * (1 - l1) ELSE v1 END, p0 * 0.8) AS w1,
         least(CASE WHEN v2 > 0 THEN v2 * (1 - l2) ELSE v2 END, p1 * 0.8) AS w2,
         CASE WHEN v3 > 0 THEN v3 * (1 - l3) ELSE v3 END AS w3
  FROM V0
)
SELECT request_id, row_ord,
       CASE WHEN w0 > 0 THEN floor(w0) ELSE w0 END AS n0_30, CASE WHEN w1 > 0 THEN floor(w1) ELSE w1 END AS n31_60,
       CASE WHEN w2 > 0 THEN floor(w2) ELSE w2 END AS n61_90, CASE WHEN w3 > 0 THEN floor(w3) ELSE w3 END AS n90_plus
FROM V1
