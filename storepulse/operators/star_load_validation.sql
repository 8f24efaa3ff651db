-- star load validation
WITH days AS (SELECT date_key FROM dim_date WHERE date_value IS NOT NULL),
grp AS (SELECT COUNT(*) AS n FROM fact_sales GROUP BY customer_id, customer_code, transaction_id, transaction_date_key, store_id, product_id, quantity, net_amount, data_source, loaded_at),
cards AS (SELECT card_number, COUNT(*) AS n FROM customer_cards WHERE card_number IS NOT NULL GROUP BY 1)
SELECT 'fact_sales' AS table_name, 'unknown_date' AS check_name,
       (SELECT COUNT(*) FROM fact_sales WHERE transaction_date_key NOT IN (SELECT date_key FROM days)) AS bad_rows
UNION ALL SELECT 'fact_sales', 'unknown_store', (SELECT COUNT(*) FROM fact_sales WHERE store_id NOT IN (SELECT store_id FROM dim_store))
UNION ALL SELECT 'fact_sales', 'unknown_product', (SELECT COUNT(*) FROM fact_sales WHERE product_id NOT IN (SELECT product_id FROM dim_product))
UNION ALL SELECT 'fact_sales', 'unknown_customer', (SELECT COUNT(*) FROM fact_sales WHERE customer_id > 0 AND customer_id NOT IN (SELECT customer_id FROM dim_customer))
UNION ALL SELECT 'fact_sales', 'repeated_row', (SELECT COALESCE(SUM(n - 1), 0) FROM grp)
UNION ALL SELECT 'fact_sales', 'padded_text', (SELECT COUNT(*) FROM fact_sales WHERE COALESCE(regexp_matches(store_id, '^[\s\x{85}\p{Z}]|[\s\x{85}\p{Z}]$'), FALSE) OR COALESCE(regexp_matches(data_source, '^[\s\x{85}\p{Z}]|[\s\x{85}\p{Z}]$'), FALSE))
UNION ALL SELECT 'dim_customer', 'unknown_first_purchase_day', (SELECT COUNT(*) FROM dim_customer WHERE first_purchase_date_key IS NOT NULL AND first_purchase_date_key NOT IN (SELECT date_key FROM days))
UNION ALL SELECT 'dim_customer', 'padded_text', (SELECT COUNT(*) FROM dim_customer WHERE COALESCE(regexp_matches(data_source, '^[\s\x{85}\p{Z}]|[\s\x{85}\p{Z}]$'), FALSE))
UNION ALL SELECT 'customer_cards', 'null_card_number', (SELECT COUNT(*) FROM customer_cards WHERE card_number IS NULL)
UNION ALL SELECT 'customer_cards', 'shared_card', (SELECT COALESCE(SUM(n), 0) FROM cards WHERE n > 1)
UNION ALL SELECT 'customer_cards', 'padded_text', (SELECT COUNT(*) FROM customer_cards WHERE COALESCE(regexp_matches(card_number, '^[\s\x{85}\p{Z}]|[\s\x{85}\p{Z}]$'), FALSE))
