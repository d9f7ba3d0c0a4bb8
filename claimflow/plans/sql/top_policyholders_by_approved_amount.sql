-- with silver
SELECT customer_id, approved_amount, CAST(row_number() OVER (ORDER BY approved_amount DESC, customer_id) AS INTEGER) AS rank
FROM (SELECT customer_id, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS approved_amount FROM silver
      WHERE customer_id IS NOT NULL AND claim_amount IS NOT NULL AND claim_status = 'Approved' GROUP BY customer_id)
ORDER BY approved_amount DESC, customer_id LIMIT 20
