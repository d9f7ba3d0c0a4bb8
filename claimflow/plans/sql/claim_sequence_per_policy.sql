-- claim_sequence_per_policy
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM claims) WHERE policy_id IS NOT NULL AND claim_date IS NOT NULL)
SELECT claim_id, policy_id, claim_date,
       CAST(dense_rank() OVER (PARTITION BY policy_id ORDER BY claim_date) AS INTEGER) AS claim_seq,
       count(*) OVER (PARTITION BY policy_id, claim_date) AS claims_same_day
FROM c
