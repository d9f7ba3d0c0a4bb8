-- top_policies_by_claim_count
SELECT policy_id, claims, CAST(row_number() OVER (ORDER BY claims DESC, policy_id) AS INTEGER) AS rank
FROM (SELECT policy_id, count(*) AS claims FROM (SELECT DISTINCT * FROM claims) WHERE policy_id IS NOT NULL GROUP BY policy_id)
ORDER BY claims DESC, policy_id LIMIT 20
