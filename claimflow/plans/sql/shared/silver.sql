WITH c AS (SELECT DISTINCT * FROM claims),
p AS (SELECT DISTINCT * FROM policies),
j AS (
  SELECT c.policy_id, c.claim_id, c.claim_date, c.decision_date, c.claim_amount,
         c.claim_status, c.claim_type, c.claim_amount IS NULL AS is_amount_missing,
         p.customer_id, p.policy_start_date, p.policy_type, p.policy_region,
         CAST(c.claim_date - p.policy_start_date AS INTEGER) AS policy_age_days,
         CAST(c.decision_date - c.claim_date AS INTEGER) AS processing_time_days,
         CAST(c.claim_date - DATE '1970-01-01' AS BIGINT) * 86400 AS claim_date_secs
  FROM c LEFT JOIN p ON c.policy_id = p.policy_id
),
day_keys AS (SELECT DISTINCT policy_id, claim_date FROM j),
history AS (
  SELECT k.policy_id, k.claim_date, count(x.claim_id) AS n
  FROM day_keys k LEFT JOIN j x
    ON x.policy_id IS NOT DISTINCT FROM k.policy_id
   AND ((k.claim_date IS NULL AND x.claim_date IS NULL)
        OR (x.claim_date >= k.claim_date - 365 AND x.claim_date <= k.claim_date - 1))
  GROUP BY k.policy_id, k.claim_date
),
scored AS (
  SELECT j.*, CAST(h.n AS BIGINT) AS claims_last_12m,
         CAST((CASE WHEN j.claim_amount > 10000 THEN 2 ELSE 0 END)
            + (CASE WHEN h.n > 3 THEN 2 ELSE 0 END)
            + (CASE WHEN j.policy_age_days < 30 THEN 3 ELSE 0 END) AS INTEGER) AS risk_score
  FROM j JOIN history h
    ON h.policy_id IS NOT DISTINCT FROM j.policy_id AND h.claim_date IS NOT DISTINCT FROM j.claim_date
),
silver AS (
  SELECT policy_id, claim_id, claim_date, decision_date, claim_amount, claim_status, claim_type,
         is_amount_missing, customer_id, policy_start_date, policy_type, policy_region,
         policy_age_days, processing_time_days, claim_date_secs, claims_last_12m, risk_score,
         CASE WHEN risk_score <= 2 THEN 'low' WHEN risk_score <= 4 THEN 'Medium'
              WHEN risk_score <= 6 THEN 'High' ELSE 'Critical' END AS risk_category
  FROM scored
)
