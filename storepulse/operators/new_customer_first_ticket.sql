-- uses valid_new_customers, first_season_tickets
WITH tickets AS (
    SELECT t.customer_id, t.transaction_id, t.net_total, MIN(s.transaction_date_key) AS day_key, MAX(s.quantity) AS most,
           SUM(CASE WHEN s.store_id LIKE '8%' THEN s.net_amount ELSE 0 END) AS online,
           SUM(CASE WHEN s.store_id LIKE '8%' THEN 0 ELSE s.net_amount END) AS offline
    FROM first_season_tickets t
    JOIN fact_sales s USING (customer_id, transaction_id)
    JOIN dim_date d ON d.date_key = s.transaction_date_key AND d.season_id = t.first_season_id
    GROUP BY ALL
),
firsts AS (
    SELECT * FROM tickets WHERE most > 0
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY day_key, transaction_id) = 1
),
largest AS (SELECT customer_id, MAX(net_total) AS largest_net_total FROM tickets GROUP BY customer_id)
SELECT l.customer_id, f.transaction_id, f.day_key AS ticket_date_key, CAST(f.net_total AS DECIMAL(28, 2)) AS net_total,
       CASE WHEN online > 0 AND offline > 0 THEN 'Omni' WHEN online > 0 THEN 'Online'
            WHEN offline > 0 THEN 'Offline' END AS channel,
       CAST(l.largest_net_total AS DECIMAL(28, 2)) AS largest_net_total
FROM largest l LEFT JOIN firsts f USING (customer_id)
WHERE l.customer_id IN (SELECT customer_id FROM valid_new_customers WHERE is_valid_new_customer = 1)
