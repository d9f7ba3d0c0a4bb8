-- claim_amount_percentiles_by_type
WITH a AS (SELECT claim_type, claim_amount FROM (SELECT DISTINCT * FROM claims) WHERE claim_amount IS NOT NULL),
r AS (SELECT claim_type, claim_amount, row_number() OVER (PARTITION BY claim_type ORDER BY claim_amount) AS k,
             count(*) OVER (PARTITION BY claim_type) AS n FROM a)
SELECT claim_type, max(n) AS claims,
       min(claim_amount) FILTER (WHERE k >= ceil(0.5 * n)) AS p50,
       min(claim_amount) FILTER (WHERE k >= ceil(0.9 * n)) AS p90,
       min(claim_amount) FILTER (WHERE k >= ceil(0.99 * n)) AS p99,
       max(claim_amount) AS max_amount
FROM r GROUP BY claim_type
