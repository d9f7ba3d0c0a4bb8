-- dim_policy
SELECT policy_id, policy_start_date, policy_type, array_to_string(list_transform(string_split(policy_region, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS policy_region
FROM (SELECT DISTINCT * FROM policies)
