-- with silver
SELECT policy_type, risk_category, count(*) AS claims,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY policy_type) AS share
FROM silver GROUP BY policy_type, risk_category
