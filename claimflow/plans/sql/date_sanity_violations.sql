-- with silver
SELECT 'before_policy_start' AS check_name, count(*) FILTER (WHERE policy_age_days < 0) AS violations FROM silver
UNION ALL SELECT 'decision_before_claim', count(*) FILTER (WHERE processing_time_days < 0) FROM silver
UNION ALL SELECT 'missing_claim_date', count(*) FILTER (WHERE claim_date IS NULL) FROM silver
UNION ALL SELECT 'claim_after_2026_06_30', count(*) FILTER (WHERE claim_date > DATE '2026-06-30') FROM silver
UNION ALL SELECT 'pending_with_decision', count(*) FILTER (WHERE claim_status = 'Pending' AND decision_date IS NOT NULL) FROM silver
