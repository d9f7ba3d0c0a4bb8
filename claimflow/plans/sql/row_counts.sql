-- row_counts
SELECT 'policyholders' AS table_name, count(*) AS row_count FROM policyholders
UNION ALL SELECT 'policies', count(*) FROM policies
UNION ALL SELECT 'claims', count(*) FROM claims
