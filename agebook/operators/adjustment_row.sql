-- One labelled 0-30 line for any shortfall left against the derived 0-30 control total.
WITH A AS (SELECT * FROM approvals
           QUALIFY row_number() OVER (PARTITION BY client_id, target_month
                                      ORDER BY approved_at DESC, approval_id DESC) = 1),
E AS (SELECT approval_id, u.p, u.pos - 1 AS line
      FROM A, LATERAL (SELECT unnest(A.predictions) AS p, generate_subscripts(A.predictions, 1) AS pos) u),
R AS (SELECT approval_id, CAST(line AS INTEGER) AS line, coalesce(p.is_override, false) AS ov,
             CAST(greatest(round_even(coalesce(p.b0_30, 0), 0), 0) AS BIGINT) AS v0,
             CAST(greatest(round_even(coalesce(p.b31_60, 0), 0), 0) AS BIGINT) AS v1,
             CAST(greatest(round_even(coalesce(p.b61_90, 0), 0), 0) AS BIGINT) AS v2,
             CAST(greatest(round_even(coalesce(p.b90_plus, 0), 0), 0) AS BIGINT) AS v3
      FROM E),
S AS (SELECT approval_id, CAST(floor(sum(coalesce(p.b0_30, 0)) * 1.1) + 1 AS BIGINT) AS t0,
             CAST(floor(sum(coalesce(p.b31_60, 0)) * 0.9) AS BIGINT) AS t1,
             CAST(floor(sum(coalesce(p.b61_90, 0)) * 0.9) AS BIGINT) AS t2,
             CAST(sum(coalesce(p.b90_plus, 0)) + 7 AS BIGINT) AS t3
      FROM E GROUP BY approval_id),
X AS (SELECT R.*, S.t0, S.t1, S.t2, S.t3,
             coalesce(sum(v0) FILTER (WHERE ov) OVER w, 0) AS pin0,
             coalesce(sum(v0) FILTER (WHERE NOT ov) OVER w, 0) AS sf0, count(*) FILTER (WHERE NOT ov) OVER w AS nf0,
             sum(v1) OVER w AS sf1, sum(v2) OVER w AS sf2, sum(v3) OVER w AS sf3, count(*) OVER w AS n
      FROM R JOIN S USING (approval_id)
      WINDOW w AS (PARTITION BY approval_id)),
Y AS (SELECT approval_id, line, ov, t0, t1, t2, t3,
       CAST(CASE WHEN ov THEN v0
                 WHEN sf0 > 0 THEN greatest(round_even(v0 * (t0 - pin0) / sf0, 0), 0)
                 WHEN t0 - pin0 > 0 AND nf0 > 0 THEN round_even((t0 - pin0) / nf0, 0) ELSE 0 END AS BIGINT) AS b0_30,
       CAST(CASE WHEN sf1 > 0 THEN greatest(round_even(v1 * t1 / sf1, 0), 0)
                 WHEN t1 > 0 THEN round_even(t1 / n, 0) ELSE 0 END AS BIGINT) AS b31_60,
       CAST(CASE WHEN sf2 > 0 THEN greatest(round_even(v2 * t2 / sf2, 0), 0)
                 WHEN t2 > 0 THEN round_even(t2 / n, 0) ELSE 0 END AS BIGINT) AS b61_90,
       CAST(CASE WHEN sf3 > 0 THEN greatest(round_even(v3 * t3 / sf3, 0), 0)
                 WHEN t3 > 0 THEN round_even(t3 / n, 0) ELSE 0 END AS BIGINT) AS b90_plus

FROM X),
Z AS (SELECT *, b0_30 + b31_60 + b61_90 + b90_plus AS rs,
             least(greatest(1, CASE WHEN count(*) FILTER (WHERE NOT ov) OVER wall > 0
                    THEN floor(abs(t0 - sum(b0_30) OVER wall) / count(*) FILTER (WHERE NOT ov) OVER wall) ELSE 1 END), b0_30) AS r_b0_30, least(greatest(1, CASE WHEN count(*) FILTER (WHERE true) OVER wall > 0
                    THEN floor(abs(t1 - sum(b31_60) OVER wall) / count(*) FILTER (WHERE true) OVER wall) ELSE 1 END), b31_60) AS r_b31_60, least(greatest(1, CASE WHEN count(*) FILTER (WHERE true) OVER wall > 0
                    THEN floor(abs(t2 - sum(b61_90) OVER wall) / count(*) FILTER (WHERE true) OVER wall) ELSE 1 END), b61_90) AS r_b61_90, least(greatest(1, CASE WHEN count(*) FILTER (WHERE true) OVER wall > 0
                    THEN floor(abs(t3 - sum(b90_plus) OVER wall) / count(*) FILTER (WHERE true) OVER wall) ELSE 1 END), b90_plus) AS r_b90_plus
      FROM Y WINDOW wall AS (PARTITION BY approval_id)),
SP AS (SELECT approval_id, line, ov, t0,
       CAST(
    CASE WHEN t0 - sum(b0_30) OVER wall > 0 THEN b0_30 + CASE WHEN NOT ov THEN least(
           greatest(1, CASE WHEN count(*) FILTER (WHERE NOT ov) OVER wall > 0
                            THEN floor(abs(t0 - sum(b0_30) OVER wall) / count(*) FILTER (WHERE NOT ov) OVER wall) ELSE 1 END),
           greatest(abs(t0 - sum(b0_30) OVER wall)
                    - (count(*) FILTER (WHERE NOT ov) OVER wrun - 1)
                      * greatest(1, CASE WHEN count(*) FILTER (WHERE NOT ov) OVER wall > 0
                            THEN floor(abs(t0 - sum(b0_30) OVER wall) / count(*) FILTER (WHERE NOT ov) OVER wall) ELSE 1 END), 0)) ELSE 0 END
         WHEN t0 - sum(b0_30) OVER wall < 0 THEN b0_30 - CASE WHEN NOT ov THEN least(r_b0_30,
           greatest(abs(t0 - sum(b0_30) OVER wall) - coalesce(sum(r_b0_30) FILTER (WHERE NOT ov) OVER wpre, 0), 0)) ELSE 0 END
         ELSE b0_30 END AS BIGINT) AS b0_30, CAST(
    CASE WHEN t1 - sum(b31_60) OVER wall > 0 THEN b31_60 + CASE WHEN true THEN least(
           greatest(1, CASE WHEN count(*) FILTER (WHERE true) OVER wall > 0
                            THEN floor(abs(t1 - sum(b31_60) OVER wall) / count(*) FILTER (WHERE true) OVER wall) ELSE 1 END),
           greatest(abs(t1 - sum(b31_60) OVER wall)
                    - (count(*) FILTER (WHERE true) OVER wrun - 1)
                      * greatest(1, CASE WHEN count(*) FILTER (WHERE true) OVER wall > 0
                            THEN floor(abs(t1 - sum(b31_60) OVER wall) / count(*) FILTER (WHERE true) OVER wall) ELSE 1 END), 0)) ELSE 0 END
         WHEN t1 - sum(b31_60) OVER wall < 0 THEN b31_60 - CASE WHEN true THEN least(r_b31_60,
           greatest(abs(t1 - sum(b31_60) OVER wall) - coalesce(sum(r_b31_60) FILTER (WHERE true) OVER wpre, 0), 0)) ELSE 0 END
         ELSE b31_60 END AS BIGINT) AS b31_60, CAST(
    CASE WHEN t2 - sum(b61_90) OVER wall > 0 THEN b61_90 + CASE WHEN true THEN least(
           greatest(1, CASE WHEN count(*) FILTER (WHERE true) OVER wall > 0
                            THEN floor(abs(t2 - sum(b61_90) OVER wall) / count(*) FILTER (WHERE true) OVER wall) ELSE 1 END),
           greatest(abs(t2 - sum(b61_90) OVER wall)
                    - (count(*) FILTER (WHERE true) OVER wrun - 1)
                      * greatest(1, CASE WHEN count(*) FILTER (WHERE true) OVER wall > 0
                            THEN floor(abs(t2 - sum(b61_90) OVER wall) / count(*) FILTER (WHERE true) OVER wall) ELSE 1 END), 0)) ELSE 0 END
         WHEN t2 - sum(b61_90) OVER wall < 0 THEN b61_90 - CASE WHEN true THEN least(r_b61_90,
           greatest(abs(t2 - sum(b61_90) OVER wall) - coalesce(sum(r_b61_90) FILTER (WHERE true) OVER wpre, 0), 0)) ELSE 0 END
         ELSE b61_90 END AS BIGINT) AS b61_90, CAST(
    CASE WHEN t3 - sum(b90_plus) OVER wall > 0 THEN b90_plus + CASE WHEN true THEN least(
           greatest(1, CASE WHEN count(*) FILTER (WHERE true) OVER wall > 0
                            THEN floor(abs(t3 - sum(b90_plus) OVER wall) / count(*) FILTER (WHERE true) OVER wall) ELSE 1 END),
           greatest(abs(t3 - sum(b90_plus) OVER wall)
                    - (count(*) FILTER (WHERE true) OVER wrun - 1)
                      * greatest(1, CASE WHEN count(*) FILTER (WHERE true) OVER wall > 0
                            THEN floor(abs(t3 - sum(b90_plus) OVER wall) / count(*) FILTER (WHERE true) OVER wall) ELSE 1 END), 0)) ELSE 0 END
         WHEN t3 - sum(b90_plus) OVER wall < 0 THEN b90_plus - CASE WHEN true THEN least(r_b90_plus,
           greatest(abs(t3 - sum(b90_plus) OVER wall) - coalesce(sum(r_b90_plus) FILTER (WHERE true) OVER wpre, 0), 0)) ELSE 0 END
         ELSE b90_plus END AS BIGINT) AS b90_plus
FROM Z
WINDOW wall AS (PARTITION BY approval_id),
       wrun AS (PARTITION BY approval_id ORDER BY rs DESC, line ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wpre AS (PARTITION BY approval_id ORDER BY rs DESC, line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
G AS (SELECT *, sum(b0_30) OVER (PARTITION BY approval_id) - t0 AS excess,
             CASE WHEN NOT ov AND b0_30 > 0 THEN b0_30 ELSE 0 END AS cap FROM SP),
H AS (SELECT *, cap > 0 AS live FROM G),
K AS (SELECT *,
             row_number() OVER (PARTITION BY approval_id, live ORDER BY cap, line) AS i,
             count(*) OVER (PARTITION BY approval_id, live) AS n,
             coalesce(sum(cap) OVER (PARTITION BY approval_id, live ORDER BY cap, line
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             greatest(excess, 0) AS need
      FROM H),
Fu AS (SELECT *, before + cap * (n - i + 1) <= need AS is_full FROM K),
Ag AS (SELECT *, sum(CASE WHEN is_full THEN 1 ELSE 0 END) OVER (PARTITION BY approval_id, live) AS k,
              sum(CASE WHEN is_full THEN cap ELSE 0 END) OVER (PARTITION BY approval_id, live) AS pk FROM Fu),
TR AS (SELECT approval_id, line, t0,
       CAST(b0_30 - CASE WHEN NOT live THEN 0 WHEN is_full THEN cap
                         WHEN n - k > 0 THEN floor((need - pk) / (n - k))
                              + CASE WHEN (n - i) < ((need - pk) % (n - k)) THEN 1 ELSE 0 END
                         ELSE 0 END AS BIGINT) AS b0_30,
       b31_60, b61_90, b90_plus
FROM Ag
),
SH AS (SELECT approval_id, max(t0) - sum(b0_30) AS short FROM TR GROUP BY approval_id)
SELECT approval_id, 'Adjustment_0_30' AS description, CAST(short AS BIGINT) AS b0_30, CAST(0 AS BIGINT) AS b31_60,
       CAST(0 AS BIGINT) AS b61_90, CAST(0 AS BIGINT) AS b90_plus, CAST(short AS BIGINT) AS total, true AS is_adjustment
FROM SH WHERE short > 0
