-- claim_burst_policies
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM claims) WHERE policy_id IS NOT NULL AND claim_date IS NOT NULL),
w AS (SELECT a.policy_id, a.claim_date, (SELECT count(*) FROM c b WHERE b.policy_id = a.policy_id
        AND b.claim_date BETWEEN a.claim_date - 27 AND a.claim_date) AS n FROM (SELECT DISTINCT policy_id, claim_date FROM c) a)
SELECT policy_id, max(n) AS max_claims_28d, min(claim_date) FILTER (WHERE n = mx) AS burst_end_date
FROM (SELECT *, max(n) OVER (PARTITION BY policy_id) AS mx FROM w) GROUP BY policy_id HAVING max(n) >= 5
