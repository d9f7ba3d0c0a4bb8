-- with silver
SELECT claim_status, bucket, count(*) AS claims FROM (
  SELECT claim_status, CASE WHEN processing_time_days IS NULL THEN 'none' WHEN processing_time_days < 0 THEN 'negative'
    WHEN processing_time_days <= 7 THEN '0-7' WHEN processing_time_days <= 14 THEN '8-14'
    WHEN processing_time_days <= 30 THEN '15-30' ELSE 'over_30' END AS bucket FROM silver)
GROUP BY claim_status, bucket
