-- dim_policyholder
SELECT customer_id, customer_age, array_to_string(list_transform(string_split(customer_region, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS customer_region, customer_tenure_days
FROM (SELECT DISTINCT * FROM policyholders)
