-- with fact
SELECT * FROM fact
