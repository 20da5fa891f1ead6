-- Per tenant: mean and sample deviation of bucket shares over rows with a positive five-bucket sum.
WITH scan AS (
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
S AS (SELECT client_id, b_current + b0_30 + b31_60 + b61_90 + b90_plus AS s, * FROM L),
P AS (SELECT client_id, b_current / s AS c, b0_30 / s AS a, b31_60 / s AS b, b61_90 / s AS d, b90_plus / s AS e
      FROM S WHERE s > 0)
SELECT client_id, avg(c) AS mean_current, stddev_samp(c) AS std_current, avg(a) AS mean_0_30,
       stddev_samp(a) AS std_0_30, avg(b) AS mean_31_60, stddev_samp(b) AS std_31_60, avg(d) AS mean_61_90,
       stddev_samp(d) AS std_61_90, avg(e) AS mean_90_plus, stddev_samp(e) AS std_90_plus, count(*) AS n_rows
FROM P GROUP BY client_id
