-- active customers
WITH params AS (SELECT DATE '2021-10-15' AS as_of),
anchors AS (
    SELECT 'CY' AS yr, as_of AS a FROM params
    UNION ALL SELECT 'PY', CAST(as_of - INTERVAL 12 MONTH AS DATE) FROM params
),
starts AS (
    SELECT yr, a, 'L12M' AS period, CAST(a - INTERVAL 12 MONTH AS DATE) AS s FROM anchors
    UNION ALL SELECT yr, a, 'FYTD',
        CASE WHEN month(a) >= 2 THEN make_date(year(a), 2, 1) ELSE make_date(year(a) - 1, 2, 1) END FROM anchors
    UNION ALL SELECT yr, a, 'STD',
        CASE WHEN month(a) >= 8 THEN make_date(year(a), 8, 1)
             WHEN month(a) >= 2 THEN make_date(year(a), 2, 1)
             ELSE make_date(year(a) - 1, 8, 1) END FROM anchors
    UNION ALL SELECT yr, a, 'YTD', make_date(year(a), 1, 1) FROM anchors
),
windows AS (
    SELECT period, yr, 'regular' AS scope, s AS start_date, a AS end_date FROM starts
    UNION ALL SELECT period, yr, 'known', CAST(s - INTERVAL 12 MONTH AS DATE), a FROM starts
),
pairs AS (
    SELECT r.period, r.yr, r.start_date AS reg_start, k.start_date AS known_start, r.end_date
    FROM windows r JOIN windows k
      ON r.period = k.period AND r.yr = k.yr AND r.scope = 'regular' AND k.scope = 'known'
),
eligible AS (
    SELECT s.*, d.date_value, s.store_id IN ('801', '802', '803') AS is_online
    FROM fact_sales s
    JOIN dim_date d ON d.date_key = s.transaction_date_key AND d.date_value IS NOT NULL
    WHERE s.customer_id > 0 AND s.quantity > 0
      AND s.data_source IS NOT NULL AND s.data_source <> 'EXCLUDE'
      AND s.store_id IN (SELECT store_id FROM dim_store)
),
cs AS (
    SELECT c.customer_id, c.first_purchase_date_key, nd.season_id AS first_season_id
    FROM dim_customer c JOIN dim_date nd ON nd.date_key = c.first_purchase_date_key
    WHERE c.customer_id > 0 AND c.data_source = 'MAIN' AND nd.season_id >= 201601
),
tickets AS (
    SELECT s.customer_id, s.transaction_id, cs.first_purchase_date_key, cs.first_season_id,
           SUM(s.net_amount) AS net_total
    FROM fact_sales s
    JOIN cs ON cs.customer_id = s.customer_id
    JOIN dim_date d ON d.date_key = s.transaction_date_key AND d.season_id = cs.first_season_id
    GROUP BY 1, 2, 3, 4
),
qual AS (SELECT DISTINCT customer_id FROM tickets WHERE net_total >= 20),
dups AS (
    SELECT card_number, MAX(customer_id) AS dedupe_id, COUNT(*) AS duplicate_count
    FROM customer_cards GROUP BY card_number HAVING COUNT(*) > 1
),
cand AS (
    SELECT s.*, cs.first_purchase_date_key, cs.first_season_id, p.department_code, p.category_age_desc
    FROM fact_sales s
    JOIN cs ON cs.customer_id = s.customer_id
    JOIN dim_date d ON d.date_key = s.transaction_date_key AND d.season_id = cs.first_season_id
    JOIN dim_store st ON st.store_id = s.store_id AND st.data_source = 'MAIN'
    JOIN dim_product p ON p.product_id = s.product_id
    WHERE s.customer_id IN (SELECT customer_id FROM qual)
),
fss AS (
    SELECT * FROM cand
    WHERE customer_code IS NULL OR customer_code NOT IN (SELECT dedupe_id FROM dups)
),
fsa AS (
    SELECT customer_id, customer_code, first_purchase_date_key, first_season_id AS first_purchase_season,
           MIN(transaction_date_key) AS first_season_purchase_key,
           MAX(transaction_date_key) AS last_season_purchase_key,
           SUM(net_amount) AS first_season_revenue,
           SUM(CASE WHEN left(store_id, 1) = '8' THEN net_amount ELSE 0 END) AS revenue_online,
           SUM(CASE WHEN left(store_id, 1) <> '8' THEN net_amount ELSE 0 END) AS revenue_offline,
           SUM(CASE WHEN category_age_desc LIKE '%BABY%' THEN net_amount ELSE 0 END) AS baby_revenue,
           SUM(CASE WHEN department_code = 'K' THEN net_amount ELSE 0 END) AS kids_revenue,
           SUM(CASE WHEN department_code = 'W' THEN net_amount ELSE 0 END) AS womens_revenue,
           SUM(CASE WHEN department_code = 'M' THEN net_amount ELSE 0 END) AS mens_revenue
    FROM fss GROUP BY 1, 2, 3, 4
    HAVING SUM(net_amount) > 0
),
seg AS (
    SELECT *,
           NULLIF(concat(CASE WHEN kids_revenue > 0 THEN 'K' ELSE '' END,
                         CASE WHEN womens_revenue > 0 THEN 'W' ELSE '' END,
                         CASE WHEN mens_revenue > 0 THEN 'M' ELSE '' END), '') AS family_segment,
           CASE WHEN revenue_online > 0 AND revenue_offline > 0 THEN 'Omni'
                WHEN revenue_online > 0 THEN 'Online'
                WHEN revenue_offline > 0 THEN 'Offline' END AS omni_segment
    FROM fsa
),
vnc AS (
    SELECT c.customer_id, c.first_purchase_date, f.first_purchase_season, f.first_season_purchase_key,
           f.first_season_revenue, f.family_segment, f.omni_segment, f.baby_revenue,
           CASE WHEN f.customer_id IS NULL THEN 0 ELSE 1 END AS is_valid_new_customer
    FROM dim_customer c LEFT JOIN seg f ON f.customer_id = c.customer_id
),
firsts AS (SELECT customer_id, MIN(date_value) AS first_day FROM eligible GROUP BY 1),
cp AS (
    SELECT e.customer_id, p.period, p.yr,
           BOOL_OR(e.date_value >= p.reg_start) AS is_active,
           BOOL_OR(e.date_value < p.reg_start) AS in_gap,
           COUNT(DISTINCT CASE WHEN e.date_value >= p.reg_start THEN e.transaction_id END) AS tickets,
           SUM(CASE WHEN e.date_value >= p.reg_start THEN e.net_amount ELSE 0 END) AS revenue,
           SUM(CASE WHEN e.date_value >= p.reg_start THEN e.quantity ELSE 0 END) AS items,
           SUM(CASE WHEN e.date_value >= p.reg_start AND e.is_online THEN e.net_amount ELSE 0 END) AS reg_on,
           SUM(CASE WHEN e.date_value >= p.reg_start AND NOT e.is_online THEN e.net_amount ELSE 0 END) AS reg_off,
           SUM(CASE WHEN e.is_online THEN e.net_amount ELSE 0 END) AS kn_on,
           SUM(CASE WHEN NOT e.is_online THEN e.net_amount ELSE 0 END) AS kn_off
    FROM eligible e JOIN pairs p ON e.date_value BETWEEN p.known_start AND p.end_date
    GROUP BY 1, 2, 3
),
valid AS (SELECT DISTINCT customer_id FROM fsa),
newc AS (
    SELECT c.customer_id, p.period, p.yr
    FROM dim_customer c JOIN valid v ON v.customer_id = c.customer_id
    JOIN pairs p ON c.first_purchase_date BETWEEN p.reg_start AND p.end_date
    WHERE c.customer_id > 0
),
hist AS (
    SELECT k.customer_id, k.period, k.yr AS "year",
           COALESCE(cp.is_active, FALSE) AS is_active,
           cp.customer_id IS NOT NULL AS is_known,
           n.customer_id IS NOT NULL AS is_new,
           COALESCE(cp.is_active AND NOT cp.in_gap AND f.first_day < p.known_start, FALSE) AS is_reactivated,
           cp.customer_id IS NOT NULL AND NOT cp.is_active AS is_lost,
           CASE WHEN cp.reg_on > 0 AND cp.reg_off > 0 THEN 'Omni' WHEN cp.reg_on > 0 THEN 'Online'
                WHEN cp.reg_off > 0 THEN 'Offline' END AS channel,
           CASE WHEN cp.kn_on > 0 AND cp.kn_off > 0 THEN 'Omni' WHEN cp.kn_on > 0 THEN 'Online'
                WHEN cp.kn_off > 0 THEN 'Offline' END AS known_channel,
           COALESCE(cp.revenue, 0) AS revenue,
           CAST(COALESCE(cp.tickets, 0) AS BIGINT) AS tickets,
           CAST(COALESCE(cp.items, 0) AS BIGINT) AS items
    FROM (SELECT customer_id, period, yr FROM cp UNION SELECT customer_id, period, yr FROM newc) k
    JOIN pairs p ON p.period = k.period AND p.yr = k.yr
    LEFT JOIN cp ON cp.customer_id = k.customer_id AND cp.period = k.period AND cp.yr = k.yr
    LEFT JOIN newc n ON n.customer_id = k.customer_id AND n.period = k.period AND n.yr = k.yr
    LEFT JOIN firsts f ON f.customer_id = k.customer_id
),
grid AS (SELECT period, yr AS "year" FROM pairs)
SELECT g.period, g."year", COUNT(h.customer_id) FILTER (WHERE h.is_active) AS active_customers
FROM grid g LEFT JOIN hist h ON h.period = g.period AND h."year" = g."year" GROUP BY 1, 2
