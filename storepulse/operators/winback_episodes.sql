-- uses eligible_sales
WITH days AS (SELECT DISTINCT customer_id, date_value FROM eligible_sales),
gaps AS (
    SELECT customer_id, date_value AS return_date,
           LAG(date_value) OVER (PARTITION BY customer_id ORDER BY date_value) AS last_purchase_date
    FROM days
),
spent AS (
    SELECT g.customer_id, g.last_purchase_date, g.return_date,
           SUM(CASE WHEN s.date_value = g.return_date AND s.is_online THEN s.net_amount ELSE 0 END) AS on_day,
           SUM(CASE WHEN s.date_value = g.return_date AND NOT s.is_online THEN s.net_amount ELSE 0 END) AS off_day,
           SUM(s.net_amount) AS revenue, COUNT(DISTINCT s.transaction_id) AS tickets
    FROM gaps g
    JOIN eligible_sales s ON s.customer_id = g.customer_id
     AND s.date_value BETWEEN g.return_date AND CAST(g.return_date + INTERVAL 12 MONTH AS DATE)
    WHERE g.return_date > CAST(g.last_purchase_date + INTERVAL 12 MONTH AS DATE)
    GROUP BY ALL
)
SELECT customer_id, last_purchase_date, return_date,
       CAST(date_diff('day', last_purchase_date, return_date) AS INT) AS dormant_days,
       CASE WHEN on_day > 0 AND off_day > 0 THEN 'Omni' WHEN on_day > 0 THEN 'Online'
            WHEN off_day > 0 THEN 'Offline' END AS return_channel,
       CAST(revenue AS DECIMAL(28, 2)) AS revenue_12m, tickets AS tickets_12m
FROM spent
