-- with fact
SELECT d.claim_type, f.claim_status,
       CAST(CASE WHEN count(f.processing_time_days) > 0
            THEN trunc(sum(f.processing_time_days) / count(f.processing_time_days)) END AS INTEGER) AS avg_processing_time_days
FROM fact f LEFT JOIN dim_claim_type d ON f.claim_type_id = d.claim_type_id
WHERE f.claim_status IS NOT NULL AND f.claim_status <> 'Pending'
GROUP BY d.claim_type, f.claim_status
ORDER BY d.claim_type ASC NULLS FIRST, avg_processing_time_days DESC NULLS LAST, f.claim_status
