-- with fact
SELECT claim_status, CAST(ROUND(sum(claim_amount) / count(claim_amount), 0) AS DECIMAL(16,0)) AS avg_claim_amount
FROM fact WHERE claim_amount IS NOT NULL AND claim_status IS NOT NULL AND claim_status <> 'Pending'
GROUP BY claim_status
