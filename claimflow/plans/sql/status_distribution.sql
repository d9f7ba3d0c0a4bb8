-- status_distribution
SELECT claim_status, count(*) AS total_claims FROM claims WHERE claim_status IS NOT NULL
GROUP BY claim_status ORDER BY total_claims DESC, claim_status
