-- null_profile
SELECT 'policyholders' AS table_name, c AS column_name, n AS null_count FROM (
  SELECT unnest(['customer_id','customer_age','customer_region','customer_tenure_days']) AS c,
         unnest([count(*) - count(customer_id), count(*) - count(customer_age), count(*) - count(customer_region), count(*) - count(customer_tenure_days)]) AS n
  FROM policyholders)
UNION ALL
SELECT 'policies', c, n FROM (
  SELECT unnest(['policy_id','customer_id','policy_start_date','policy_type','policy_region']) AS c,
         unnest([count(*) - count(policy_id), count(*) - count(customer_id), count(*) - count(policy_start_date), count(*) - count(policy_type), count(*) - count(policy_region)]) AS n
  FROM policies)
UNION ALL
SELECT 'claims', c, n FROM (
  SELECT unnest(['claim_id','policy_id','claim_date','decision_date','claim_amount','claim_status','claim_type']) AS c,
         unnest([count(*) - count(claim_id), count(*) - count(policy_id), count(*) - count(claim_date), count(*) - count(decision_date), count(*) - count(claim_amount), count(*) - count(claim_status), count(*) - count(claim_type)]) AS n
  FROM claims)
