-- daily revenue by channel
WITH eligible AS (
    SELECT s.*, d.date_value, s.store_id IN ('801', '802', '803') AS is_online
    FROM fact_sales s
    JOIN dim_date d ON d.date_key = s.transaction_date_key AND d.date_value IS NOT NULL
    WHERE s.customer_id > 0 AND s.quantity > 0
      AND s.data_source IS NOT NULL AND s.data_source <> 'EXCLUDE'
      AND s.store_id IN (SELECT store_id FROM dim_store)
)
SELECT date_value,
       SUM(CASE WHEN is_online THEN net_amount ELSE 0 END) AS online_revenue,
       SUM(CASE WHEN NOT is_online THEN net_amount ELSE 0 END) AS offline_revenue,
       COUNT(DISTINCT (customer_id, transaction_id)) AS tickets,
       CAST(SUM(quantity) AS BIGINT) AS items,
       COUNT(DISTINCT customer_id) AS customers
FROM eligible GROUP BY 1
