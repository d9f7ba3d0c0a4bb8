-- region_spelling_audit
SELECT 'policyholders' AS source, customer_region AS raw_region, array_to_string(list_transform(string_split(customer_region, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS cleaned_region, count(*) AS rows
FROM policyholders WHERE customer_region IS NOT NULL GROUP BY customer_region
UNION ALL
SELECT 'policies', policy_region, array_to_string(list_transform(string_split(policy_region, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), count(*)
FROM policies WHERE policy_region IS NOT NULL GROUP BY policy_region
