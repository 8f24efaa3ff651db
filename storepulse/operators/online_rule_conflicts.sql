-- online rule conflicts
WITH codes AS (SELECT store_id FROM dim_store UNION SELECT store_id FROM fact_sales),
sold AS (SELECT store_id, COUNT(*) AS lines, SUM(net_amount) AS net_amount FROM fact_sales GROUP BY 1),
f AS (
    SELECT c.store_id, c.store_id IN (SELECT store_id FROM dim_store) AS in_dim_store,
           left(c.store_id, 1) = '8' AS prefix_online, c.store_id IN ('801', '802', '803') AS list_online,
           COALESCE(s.lines, 0) AS lines, COALESCE(s.net_amount, 0) AS net_amount
    FROM codes c LEFT JOIN sold s ON s.store_id = c.store_id
)
SELECT * FROM f WHERE prefix_online <> list_online
