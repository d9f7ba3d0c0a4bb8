-- amount_outliers_by_type
WITH a AS (SELECT * FROM (SELECT DISTINCT * FROM claims) WHERE claim_amount IS NOT NULL),
s AS (SELECT claim_type, avg(CAST(claim_amount AS DOUBLE)) AS m, stddev_samp(CAST(claim_amount AS DOUBLE)) AS sd FROM a GROUP BY claim_type)
SELECT a.claim_id, a.claim_type, a.claim_amount, (CAST(a.claim_amount AS DOUBLE) - s.m) / s.sd AS z
FROM a JOIN s ON a.claim_type IS NOT DISTINCT FROM s.claim_type
WHERE s.sd > 0 AND abs((CAST(a.claim_amount AS DOUBLE) - s.m) / s.sd) > 4
