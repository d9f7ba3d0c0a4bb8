-- with silver
SELECT c.customer_id,
       (SELECT count(DISTINCT p.policy_id) FROM policies p WHERE p.customer_id = c.customer_id) AS policies,
       (SELECT count(*) FROM silver s WHERE s.customer_id = c.customer_id) AS claims,
       (SELECT count(*) FROM silver s WHERE s.customer_id = c.customer_id AND s.claim_status = 'Pending') AS pending_claims,
       CAST(coalesce((SELECT sum(s.claim_amount) FROM silver s WHERE s.customer_id = c.customer_id), 0) AS DECIMAL(22,2)) AS total_claimed
FROM (SELECT DISTINCT customer_id FROM policyholders WHERE customer_id IS NOT NULL) c
