-- duplicate_profile
SELECT t AS table_name, total AS total_rows, dist AS distinct_rows, total - dist AS duplicate_rows FROM (
  SELECT 'policyholders' AS t, (SELECT count(*) FROM policyholders) AS total, (SELECT count(*) FROM (SELECT DISTINCT * FROM policyholders)) AS dist
  UNION ALL SELECT 'policies', (SELECT count(*) FROM policies), (SELECT count(*) FROM (SELECT DISTINCT * FROM policies))
  UNION ALL SELECT 'claims', (SELECT count(*) FROM claims), (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)))
