-- orphan_policies
SELECT * FROM (SELECT DISTINCT * FROM policies) p
WHERE p.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM policyholders c WHERE c.customer_id = p.customer_id)
