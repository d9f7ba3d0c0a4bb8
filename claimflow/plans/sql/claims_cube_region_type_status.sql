-- with silver
SELECT region, claim_type, claim_status,
       CAST(grouping(region, claim_type, claim_status) AS INTEGER) AS grouping_level,
       count(*) AS claims, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_amount
FROM (SELECT array_to_string(list_transform(string_split(policy_region, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, claim_type, claim_status, claim_amount FROM silver)
GROUP BY CUBE (region, claim_type, claim_status)
