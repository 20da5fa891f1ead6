-- Approved lines as predicted rows; newest approval, then later line, wins per key.
WITH E AS (
  SELECT a.approval_id, a.client_id, CAST(a.target_month || '-01' AS DATE) AS month, a.model_version,
         a.approved_by, a.approved_at, a.comment, u.p, u.pos
  FROM approvals a, LATERAL (SELECT unnest(a.predictions) AS p, generate_subscripts(a.predictions, 1) AS pos) u
), R AS (
  SELECT approval_id, client_id, month, trim(p.description) AS description, pos,
         coalesce(p.current, coalesce(p.b0_30, 0)) AS b_current, coalesce(p.b0_30, 0) AS b0_30,
         coalesce(p.b31_60, 0) AS b31_60, coalesce(p.b61_90, 0) AS b61_90, coalesce(p.b90_plus, 0) AS b90_plus,
         coalesce(p.total, coalesce(p.b0_30, 0) + coalesce(p.b31_60, 0) + coalesce(p.b61_90, 0)
                  + coalesce(p.b90_plus, 0)) AS total,
         coalesce(p.is_override, false) AS is_override, coalesce(p.user_added, false) AS user_added,
         coalesce(p.auto_generated, false) AS auto_generated, coalesce(p.is_new, false) AS is_new,
         coalesce(p.is_adjustment, false) AS is_adjustment, true AS predicted, model_version, approved_by,
         approved_at, comment AS approval_comment, 'web' AS origin
  FROM E
)
SELECT client_id, month, description, b_current, b0_30, b31_60, b61_90, b90_plus, total, is_override,
       user_added, auto_generated, is_new, is_adjustment, predicted, model_version, approved_by, approved_at,
       approval_comment, origin
FROM R
QUALIFY row_number() OVER (PARTITION BY client_id, month, description
                           ORDER BY approved_at DESC, approval_id DESC, pos DESC) = 1
