-- duplicate fact lines
SELECT customer_id, customer_code, transaction_id, transaction_date_key, store_id, product_id, quantity, net_amount, data_source, COUNT(*) AS copies, COUNT(DISTINCT loaded_at) AS loads,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM fact_sales GROUP BY ALL HAVING COUNT(*) > 1
