-- Label 1 when the cleaned customer appears in the tenant's next observed month.
WITH scan AS (
  SELECT client_id, CAST(month || '-01' AS DATE) AS month, description,
         coalesce(aging."current", 0) AS b_current, coalesce(aging."0_30", 0) AS b0_30,
         coalesce(aging."31_60", 0) AS b31_60, coalesce(aging."61_90", 0) AS b61_90,
         coalesce(aging."90_plus", 0) AS b90_plus, total, predicted, created_at
  FROM ar_ledger WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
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
), T AS (
  SELECT L.client_id, L.month, C.clean AS description, L.description AS raw_description, L.b_current, L.b0_30,
         L.b31_60, L.b61_90, L.b90_plus, L.total, L.predicted, L.created_at
  FROM L JOIN C ON L.description = C.d
  QUALIFY row_number() OVER (PARTITION BY L.client_id, L.month, C.clean
                             ORDER BY L.created_at DESC, L.total DESC, L.description DESC) = 1
), I AS (
  SELECT client_id, month, CAST(dense_rank() OVER (PARTITION BY client_id ORDER BY month) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT client_id, month FROM T)
), TI AS (
  SELECT T.*, I.idx, max(I.idx) OVER (PARTITION BY T.client_id) AS last_idx FROM T JOIN I USING (client_id, month)
)
SELECT a.client_id, a.month, a.description,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM TI b WHERE b.client_id = a.client_id AND b.description = a.description
                                              AND b.idx = a.idx + 1) THEN 1 ELSE 0 END AS INTEGER) AS label
FROM TI a WHERE a.idx < a.last_idx
