-- with fact
SELECT * FROM dim_claim_type
