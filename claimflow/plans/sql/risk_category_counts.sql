-- with fact
SELECT risk_category, count(*) AS total_claims FROM fact GROUP BY risk_category ORDER BY total_claims DESC, risk_category
