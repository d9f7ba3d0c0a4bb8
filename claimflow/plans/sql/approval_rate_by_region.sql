-- with silver
SELECT region, total_claims, approved_claims,
       CAST(ROUND(CAST(approved_claims AS DECIMAL(38,6)) * 100 / total_claims, 2) AS DOUBLE) AS approval_rate
FROM (SELECT array_to_string(list_transform(string_split(policy_region, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, count(*) AS total_claims,
             count(*) FILTER (WHERE claim_status = 'Approved') AS approved_claims
      FROM silver GROUP BY 1)
