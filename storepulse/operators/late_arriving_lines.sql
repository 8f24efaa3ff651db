-- late arriving lines
WITH lines AS (
    SELECT s.customer_id, s.net_amount, s.loaded_at, d.date_value
    FROM fact_sales s JOIN dim_date d ON d.date_key = s.transaction_date_key AND d.date_value IS NOT NULL
)
SELECT r.run_id, r.as_of, r.run_ts,
       COUNT(l.loaded_at) AS late_lines, COALESCE(SUM(l.net_amount), 0) AS late_net_amount,
       COUNT(DISTINCT CASE WHEN l.customer_id > 0 THEN l.customer_id END) AS late_customers
FROM refresh_schedule r LEFT JOIN lines l ON l.date_value <= r.as_of AND l.loaded_at > r.run_ts
GROUP BY 1, 2, 3
