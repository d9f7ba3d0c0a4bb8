-- with silver
SELECT band, count(*) AS claims, avg(CAST(claim_amount AS DOUBLE)) AS avg_amount,
       CAST(count(*) FILTER (WHERE risk_category = 'Critical') AS DOUBLE) / count(*) AS critical_share
FROM (SELECT *, CASE WHEN policy_age_days IS NULL THEN 'unknown' WHEN policy_age_days < 0 THEN 'negative'
    WHEN policy_age_days <= 29 THEN '0-29' WHEN policy_age_days <= 364 THEN '30-364'
    WHEN policy_age_days <= 729 THEN '365-729' ELSE '730+' END AS band FROM silver)
GROUP BY band
