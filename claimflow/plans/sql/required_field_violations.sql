-- required_field_violations
SELECT 'policyholders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM policyholders
UNION ALL SELECT 'policyholders', 'customer_tenure_days', count(*) FILTER (WHERE customer_tenure_days IS NULL) FROM policyholders
UNION ALL SELECT 'policies', 'policy_id', count(*) FILTER (WHERE policy_id IS NULL) FROM policies
UNION ALL SELECT 'policies', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM policies
UNION ALL SELECT 'policies', 'policy_type', count(*) FILTER (WHERE policy_type IS NULL) FROM policies
UNION ALL SELECT 'claims', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM claims
UNION ALL SELECT 'claims', 'policy_id', count(*) FILTER (WHERE policy_id IS NULL) FROM claims
UNION ALL SELECT 'claims', 'claim_type', count(*) FILTER (WHERE claim_type IS NULL) FROM claims
