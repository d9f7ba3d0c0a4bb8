-- orphan_claims
SELECT * FROM (SELECT DISTINCT * FROM claims) c
WHERE c.policy_id IS NULL OR NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = c.policy_id)
