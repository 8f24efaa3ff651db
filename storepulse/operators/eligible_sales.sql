-- eligible sales
WITH eligible AS (
    SELECT s.*, d.date_value, s.store_id IN ('801', '802', '803') AS is_online
    FROM fact_sales s
    JOIN dim_date d ON d.date_key = s.transaction_date_key AND d.date_value IS NOT NULL
    WHERE s.customer_id > 0 AND s.quantity > 0
      AND s.data_source IS NOT NULL AND s.data_source <> 'EXCLUDE'
      AND s.store_id IN (SELECT store_id FROM dim_store)
)
SELECT customer_id, customer_code, transaction_id, transaction_date_key, store_id, product_id, quantity, net_amount, data_source, loaded_at, date_value, is_online FROM eligible
