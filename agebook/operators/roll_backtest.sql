-- Every month's rolls forecast with the rates of earlier months.
WITH scan AS (
  SELECT client_id, CAST(month || '-01' AS DATE) AS month, description,
         coalesce(aging."current", 0) AS b_current, coalesce(aging."0_30", 0) AS b0_30,
         coalesce(aging."31_60", 0) AS b31_60, coalesce(aging."61_90", 0) AS b61_90,
         coalesce(aging."90_plus", 0) AS b90_plus, total, predicted, created_at
  FROM ar_ledger WHERE NOT predicted AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
), L AS (
  SELECT * FROM scan
  QUALIFY row_number() OVER (PARTITION BY client_id, month, description
                             ORDER BY created_at DESC, total DESC, b_current DESC, b0_30 DESC, b31_60 DESC,
                                      b61_90 DESC, b90_plus DESC) = 1
), N AS (
  SELECT DISTINCT description AS d FROM L
), W AS (
  SELECT d, u.w, u.pos FROM N, LATERAL (
    SELECT unnest(string_split(regexp_replace(regexp_replace(coalesce(d, ''), '[\s\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g'), ' ')) AS w,
           generate_subscripts(string_split(regexp_replace(regexp_replace(coalesce(d, ''), '[\s\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g'), ' '), 1) AS pos) u
), F AS (
  SELECT W.d, W.pos, W.w, regexp_replace(W.w, '[.,!?;:]+$', '') AS core_orig, t.correct
  FROM W LEFT JOIN typo_fixes t ON lower(regexp_replace(W.w, '[.,!?;:]+$', '')) = t.wrong
), C AS (
  SELECT d, string_agg(CASE
      WHEN correct IS NULL THEN w
      WHEN upper(w) = w AND lower(w) <> w THEN upper(correct) || substr(w, length(core_orig) + 1)
      WHEN upper(left(w, 1)) || lower(substr(w, 2)) = w AND lower(w) <> w
           THEN upper(left(correct, 1)) || substr(correct, 2) || substr(w, length(core_orig) + 1)
      ELSE correct || substr(w, length(core_orig) + 1) END, ' ' ORDER BY pos) AS clean
  FROM F GROUP BY d
), B AS (
  SELECT L.client_id, L.month, lower(C.clean) AS ckey, sum(b_current) AS c0, sum(b0_30) AS c1, sum(b31_60) AS c2,
         sum(b61_90) AS c3, sum(b90_plus) AS c4
  FROM L JOIN C ON L.description = C.d GROUP BY ALL
), P AS (
  SELECT a.client_id, CAST(a.month + INTERVAL 1 MONTH AS DATE) AS month
  FROM (SELECT DISTINCT client_id, month FROM B) a
  WHERE EXISTS (SELECT 1 FROM B b WHERE b.client_id = a.client_id AND b.month = a.month + INTERVAL 1 MONTH)
), S AS (
  SELECT P.client_id, P.month, s.step,
         greatest(CASE s.step WHEN 'current_to_0_30' THEN a.c0 WHEN '0_30_to_31_60' THEN a.c1
                              WHEN '31_60_to_61_90' THEN a.c2 ELSE a.c3 + a.c4 END, 0) AS source,
         greatest(coalesce(CASE s.step WHEN 'current_to_0_30' THEN b.c1 WHEN '0_30_to_31_60' THEN b.c2
                                       WHEN '31_60_to_61_90' THEN b.c3 ELSE b.c4 END, 0), 0) AS held
  FROM P JOIN B a ON a.client_id = P.client_id AND a.month + INTERVAL 1 MONTH = P.month
  LEFT JOIN B b ON b.client_id = P.client_id AND b.month = P.month AND b.ckey = a.ckey,
  (VALUES ('current_to_0_30'), ('0_30_to_31_60'), ('31_60_to_61_90'), ('older_to_90_plus')) s(step)
), R AS (
  SELECT client_id, month, step, sum(source) AS source, sum(least(held, source)) AS rolled FROM S GROUP BY ALL
)
SELECT a.client_id, a.month, a.step, count(b.month) AS earlier_pairs, a.source,
       CASE WHEN sum(b.source) <> 0 THEN sum(b.rolled) / sum(b.source) END AS rate,
       CASE WHEN sum(b.source) <> 0 THEN sum(b.rolled) / sum(b.source) * a.source END AS forecast, a.rolled AS actual
FROM R a LEFT JOIN R b ON b.client_id = a.client_id AND b.step = a.step AND b.month < a.month
GROUP BY a.client_id, a.month, a.step, a.source, a.rolled
