-- days_since_previous_claim
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM claims) WHERE policy_id IS NOT NULL AND claim_date IS NOT NULL)
SELECT a.claim_id, a.policy_id, a.claim_date,
       (SELECT max(b.claim_date) FROM c b WHERE b.policy_id = a.policy_id AND b.claim_date < a.claim_date) AS previous_claim_date,
       CAST(a.claim_date - (SELECT max(b.claim_date) FROM c b WHERE b.policy_id = a.policy_id AND b.claim_date < a.claim_date) AS INTEGER) AS days_since_previous
FROM c a
