-- One row per exact key: latest load's values, first load time.
SELECT client_id, month, description, aging."current" AS b_current, aging."0_30" AS b0_30,
       aging."31_60" AS b31_60, aging."61_90" AS b61_90, aging."90_plus" AS b90_plus, total, predicted,
       min(created_at) OVER (PARTITION BY client_id, month, description) AS created_at
FROM ar_ledger
QUALIFY row_number() OVER (PARTITION BY client_id, month, description
                           ORDER BY created_at DESC, total DESC, aging."0_30" DESC NULLS LAST,
                                    aging."current" DESC NULLS LAST, aging."31_60" DESC NULLS LAST,
                                    aging."61_90" DESC NULLS LAST, aging."90_plus" DESC NULLS LAST) = 1
