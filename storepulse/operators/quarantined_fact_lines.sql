-- quarantined fact lines
WITH f AS (
    SELECT s.*,
           list_filter([
               CASE WHEN s.transaction_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_value IS NOT NULL) THEN 'unknown_date' END,
               CASE WHEN s.store_id NOT IN (SELECT store_id FROM dim_store) THEN 'unknown_store' END,
               CASE WHEN s.product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product' END,
               CASE WHEN s.customer_id > 0 AND s.customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'unknown_customer' END
           ], lambda x: x IS NOT NULL) AS failed_checks
    FROM fact_sales s
)
SELECT * FROM f WHERE len(failed_checks) > 0
