-- with fact
,
versions AS (SELECT policy_id, count(*) - 1 AS extra FROM p GROUP BY policy_id),
stages AS (
  SELECT 'raw' AS stage, count(*) AS row_count, sum(claim_amount) AS amount FROM claims
  UNION ALL
  SELECT 'repeats_removed', (SELECT count(*) FROM c) - (SELECT count(*) FROM claims),
         (SELECT sum(claim_amount) FROM c) - (SELECT sum(claim_amount) FROM claims)
  UNION ALL
  SELECT 'policy_fan_out', sum(extra), sum(extra * claim_amount) FROM c JOIN versions USING (policy_id)
  UNION ALL
  SELECT 'fact', count(*), sum(claim_amount) FROM fact
)
SELECT stage, CAST(row_count AS BIGINT) AS row_count, CAST(coalesce(amount, 0) AS DECIMAL(22,2)) AS amount FROM stages
