-- with silver
SELECT customer_id, count(*) AS claims, count(DISTINCT policy_id) AS policies,
       CAST(coalesce(sum(claim_amount) FILTER (WHERE claim_status = 'Approved'), 0) AS DECIMAL(22,2)) AS approved_amount,
       max(risk_score) AS max_risk_score, min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date
FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
