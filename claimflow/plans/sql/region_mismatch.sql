-- region_mismatch
WITH sp AS (SELECT customer_id, array_to_string(list_transform(string_split(policy_region, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS r FROM (SELECT DISTINCT * FROM policies)),
sc AS (SELECT customer_id, array_to_string(list_transform(string_split(customer_region, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS r FROM (SELECT DISTINCT * FROM policyholders))
SELECT
  (SELECT count(*) FROM policies p JOIN policyholders c ON p.customer_id = c.customer_id
    WHERE NOT (p.policy_region IS NOT NULL AND c.customer_region IS NOT NULL AND p.policy_region = c.customer_region)) AS raw_mismatches,
  (SELECT count(*) FROM sp JOIN sc ON sp.customer_id = sc.customer_id
    WHERE sp.r IS NOT NULL AND sc.r IS NOT NULL AND sp.r <> sc.r) AS true_mismatches,
  (SELECT count(*) FROM sp JOIN sc ON sp.customer_id = sc.customer_id
    WHERE sp.r IS NULL OR sc.r IS NULL) AS unknown_region
