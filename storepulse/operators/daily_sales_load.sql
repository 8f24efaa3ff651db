-- accepted fact lines, each once, with its first arrival
SELECT customer_id, customer_code, transaction_id, transaction_date_key, store_id, product_id, quantity, net_amount, data_source,
       min(loaded_at) AS loaded_at
FROM fact_sales
WHERE transaction_date_key IN (SELECT date_key FROM dim_date WHERE date_value IS NOT NULL)
  AND store_id IN (SELECT store_id FROM dim_store)
  AND product_id IN (SELECT product_id FROM dim_product)
  AND (customer_id <= 0 OR customer_id IN (SELECT customer_id FROM dim_customer))
GROUP BY ALL
