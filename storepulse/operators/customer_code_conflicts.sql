-- customer code conflicts
SELECT customer_id, COUNT(DISTINCT customer_code) AS codes, MIN(customer_code) AS min_code,
       MAX(customer_code) AS max_code, COUNT(*) AS lines
FROM fact_sales WHERE customer_id > 0 AND customer_code IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT customer_code) >= 2
