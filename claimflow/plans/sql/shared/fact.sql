dim_claim_type AS (
  SELECT claim_type, CAST(row_number() OVER (ORDER BY claim_type ASC NULLS FIRST) AS INTEGER) AS claim_type_id
  FROM (SELECT DISTINCT claim_type FROM silver)
),
fact AS (
  SELECT s.claim_id, s.policy_id, s.customer_id, d.claim_type_id, s.claim_date, s.decision_date,
         s.claim_amount, s.claim_status, s.policy_age_days, s.processing_time_days,
         s.claims_last_12m, s.risk_score, s.risk_category, s.is_amount_missing
  FROM silver s LEFT JOIN dim_claim_type d ON s.claim_type = d.claim_type
)
