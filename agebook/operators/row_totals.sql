-- Newest approvals' lines rounded half-to-even, floored at 0; total = current = aged sum.
WITH A AS (SELECT * FROM approvals
           QUALIFY row_number() OVER (PARTITION BY client_id, target_month
                                      ORDER BY approved_at DESC, approval_id DESC) = 1),
E AS (SELECT approval_id, u.p, u.pos - 1 AS line
      FROM A, LATERAL (SELECT unnest(A.predictions) AS p, generate_subscripts(A.predictions, 1) AS pos) u),
R AS (SELECT approval_id, CAST(line AS INTEGER) AS line,
             CAST(greatest(round_even(coalesce(p.b0_30, 0), 0), 0) AS BIGINT) AS b0_30,
             CAST(greatest(round_even(coalesce(p.b31_60, 0), 0), 0) AS BIGINT) AS b31_60,
             CAST(greatest(round_even(coalesce(p.b61_90, 0), 0), 0) AS BIGINT) AS b61_90,
             CAST(greatest(round_even(coalesce(p.b90_plus, 0), 0), 0) AS BIGINT) AS b90_plus
      FROM E)
SELECT *, b0_30 + b31_60 + b61_90 + b90_plus AS b_current, b0_30 + b31_60 + b61_90 + b90_plus AS total FROM R
