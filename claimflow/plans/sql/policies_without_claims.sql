-- policies_without_claims
SELECT policy_id, min(policy_type) AS policy_type, min(policy_start_date) AS policy_start_date
FROM policies p WHERE policy_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.policy_id = p.policy_id)
GROUP BY policy_id
