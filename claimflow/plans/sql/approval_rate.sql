-- with fact
SELECT approved_claim, total_claim,
       CASE WHEN total_claim > 0 THEN CAST(ROUND(CAST(approved_claim AS DECIMAL(38,6)) * 100 / total_claim, 2) AS DOUBLE) END AS approval_rate
FROM (SELECT CAST(count(*) FILTER (WHERE claim_status = 'Approved') AS BIGINT) AS approved_claim,
             CAST(count(*) AS BIGINT) AS total_claim FROM fact)
