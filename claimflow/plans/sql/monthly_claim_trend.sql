-- with fact
SELECT total_claims, month_year FROM (
  SELECT date_trunc('month', claim_date) AS m, count(*) AS total_claims,
         strftime(date_trunc('month', claim_date), '%b-%Y') AS month_year
  FROM fact GROUP BY 1, 3) ORDER BY m ASC NULLS FIRST
