-- uses eligible_sales
WITH held AS (
    SELECT r.run_id, r.as_of, r.run_ts, e.customer_id, e.net_amount, e.is_online,
           COALESCE(e.loaded_at <= r.run_ts, FALSE) AS seen
    FROM refresh_schedule r
    JOIN eligible_sales e ON e.date_value BETWEEN CAST(r.as_of - INTERVAL 12 MONTH AS DATE) AND r.as_of
),
sides AS (
    SELECT run_id, customer_id, bool_or(seen) AS reported,
           SUM(net_amount) AS final_revenue, COALESCE(SUM(net_amount) FILTER (seen), 0) AS reported_revenue,
           COALESCE(SUM(net_amount) FILTER (is_online), 0) > 0 AS f_on,
           COALESCE(SUM(net_amount) FILTER (NOT is_online), 0) > 0 AS f_off,
           COALESCE(SUM(net_amount) FILTER (seen AND is_online), 0) > 0 AS r_on,
           COALESCE(SUM(net_amount) FILTER (seen AND NOT is_online), 0) > 0 AS r_off
    FROM held GROUP BY ALL
)
SELECT r.run_id, r.as_of, r.run_ts,
       COUNT(s.customer_id) FILTER (s.reported) AS reported_customers, COUNT(s.customer_id) AS final_customers,
       COALESCE(SUM(s.reported_revenue), 0) AS reported_revenue, COALESCE(SUM(s.final_revenue), 0) AS final_revenue,
       COUNT(s.customer_id) FILTER ((s.f_on, s.f_off) <> (s.r_on, s.r_off)) AS relabelled_customers
FROM refresh_schedule r LEFT JOIN sides s ON s.run_id = r.run_id
GROUP BY ALL
