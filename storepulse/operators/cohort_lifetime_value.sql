-- uses eligible_sales, valid_new_customers, retail_calendar
WITH members AS (
    SELECT DISTINCT customer_id, first_purchase_season AS cohort FROM valid_new_customers WHERE is_valid_new_customer = 1
),
bought AS (SELECT s.customer_id, c.season_id, s.net_amount FROM eligible_sales s JOIN retail_calendar c USING (date_value)),
sizes AS (SELECT cohort, COUNT(*) AS new_customers FROM members GROUP BY cohort),
seasons AS (
    SELECT y * 100 + half AS season_id FROM range(1990, 2100) t(y), (VALUES (1), (2)) h(half)
    WHERE y * 100 + half <= (SELECT MAX(season_id) FROM bought)
),
sums AS (
    SELECT z.cohort, n.season_id, z.new_customers, COUNT(DISTINCT b.customer_id) AS active, COALESCE(SUM(b.net_amount), 0) AS revenue
    FROM sizes z
    JOIN seasons n ON n.season_id >= z.cohort
    LEFT JOIN (SELECT m.cohort, b.* FROM members m JOIN bought b USING (customer_id)) b
      ON b.cohort = z.cohort AND b.season_id = n.season_id
    GROUP BY ALL
),
running AS (SELECT *, SUM(revenue) OVER (PARTITION BY cohort ORDER BY season_id) AS so_far FROM sums)
SELECT cohort AS first_purchase_season, season_id,
       CAST(2 * (season_id // 100 - cohort // 100) + season_id % 100 - cohort % 100 AS INT) AS seasons_since,
       new_customers, active AS active_customers, CAST(revenue AS DECIMAL(28, 2)) AS revenue,
       CAST(so_far AS DECIMAL(28, 2)) AS cumulative_revenue,
       CAST(active AS DOUBLE) / new_customers AS retention_rate,
       CAST(so_far AS DOUBLE) / new_customers AS value_per_customer
FROM running
