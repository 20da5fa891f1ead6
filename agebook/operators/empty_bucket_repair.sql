-- Lines with a positive total but empty aged buckets take the total as 0-30 and current.
WITH A AS (SELECT * FROM approvals
           QUALIFY row_number() OVER (PARTITION BY client_id, target_month
                                      ORDER BY approved_at DESC, approval_id DESC) = 1),
E AS (SELECT approval_id, u.p, u.pos - 1 AS line
      FROM A, LATERAL (SELECT unnest(A.predictions) AS p, generate_subscripts(A.predictions, 1) AS pos) u),
R AS (SELECT approval_id, CAST(line AS INTEGER) AS line, coalesce(p.current, 0) AS c, coalesce(p.b0_30, 0) AS a,
             coalesce(p.b31_60, 0) AS b, coalesce(p.b61_90, 0) AS d, coalesce(p.b90_plus, 0) AS e,
             coalesce(p.total, 0) AS total FROM E)
SELECT approval_id, line,
       CASE WHEN total > 0 AND a + b + d + e = 0 THEN total ELSE c END AS b_current,
       CASE WHEN total > 0 AND a + b + d + e = 0 THEN total ELSE a END AS b0_30,
       b AS b31_60, d AS b61_90, e AS b90_plus, total, (total > 0 AND a + b + d + e = 0) AS repaired
FROM R
