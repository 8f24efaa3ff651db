-- label changes week over week
WITH params_o AS (SELECT DATE '2021-10-11' AS as_of),
anchors_o AS (
    SELECT 'CY' AS yr, as_of AS a FROM params_o
    UNION ALL SELECT 'PY', CAST(as_of - INTERVAL 12 MONTH AS DATE) FROM params_o
),
starts_o AS (
    SELECT yr, a, 'L12M' AS period, CAST(a - INTERVAL 12 MONTH AS DATE) AS s FROM anchors_o
    UNION ALL SELECT yr, a, 'FYTD',
        CASE WHEN month(a) >= 2 THEN make_date(year(a), 2, 1) ELSE make_date(year(a) - 1, 2, 1) END FROM anchors_o
    UNION ALL SELECT yr, a, 'STD',
        CASE WHEN month(a) >= 8 THEN make_date(year(a), 8, 1)
             WHEN month(a) >= 2 THEN make_date(year(a), 2, 1)
             ELSE make_date(year(a) - 1, 8, 1) END FROM anchors_o
    UNION ALL SELECT yr, a, 'YTD', make_date(year(a), 1, 1) FROM anchors_o
),
windows_o AS (
    SELECT period, yr, 'regular' AS scope, s AS start_date, a AS end_date FROM starts_o
    UNION ALL SELECT period, yr, 'known', CAST(s - INTERVAL 12 MONTH AS DATE), a FROM starts_o
),
pairs_o AS (
    SELECT r.period, r.yr, r.start_date AS reg_start, k.start_date AS known_start, r.end_date
    FROM windows_o r JOIN windows_o k
      ON r.period = k.period AND r.yr = k.yr AND r.scope = 'regular' AND k.scope = 'known'
),
params_n AS (SELECT DATE '2021-10-18' AS as_of),
anchors_n AS (
    SELECT 'CY' AS yr, as_of AS a FROM params_n
    UNION ALL SELECT 'PY', CAST(as_of - INTERVAL 12 MONTH AS DATE) FROM params_n
),
starts_n AS (
    SELECT yr, a, 'L12M' AS period, CAST(a - INTERVAL 12 MONTH AS DATE) AS s FROM anchors_n
    UNION ALL SELECT yr, a, 'FYTD',
        CASE WHEN month(a) >= 2 THEN make_date(year(a), 2, 1) ELSE make_date(year(a) - 1, 2, 1) END FROM anchors_n
    UNION ALL SELECT yr, a, 'STD',
        CASE WHEN month(a) >= 8 THEN make_date(year(a), 8, 1)
             WHEN month(a) >= 2 THEN make_date(year(a), 2, 1)
             ELSE make_date(year(a) - 1, 8, 1) END FROM anchors_n
    UNION ALL SELECT yr, a, 'YTD', make_date(year(a), 1, 1) FROM anchors_n
),
windows_n AS (
    SELECT period, yr, 'regular' AS scope, s AS start_date, a AS end_date FROM starts_n
    UNION ALL SELECT period, yr, 'known', CAST(s - INTERVAL 12 MONTH AS DATE), a FROM starts_n
),
pairs_n AS (
    SELECT r.period, r.yr, r.start_date AS reg_start, k.start_date AS known_start, r.end_date
    FROM windows_n r JOIN windows_n k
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
ps_o AS (
    SELECT e.customer_id, w.period, w.yr, w.scope,
           SUM(CASE WHEN e.is_online THEN e.net_amount ELSE 0 END) AS online_revenue,
           SUM(CASE WHEN NOT e.is_online THEN e.net_amount ELSE 0 END) AS offline_revenue
    FROM eligible e JOIN windows_o w ON e.date_value BETWEEN w.start_date AND w.end_date
    GROUP BY 1, 2, 3, 4
),
lab_o AS (
    SELECT *, CASE WHEN online_revenue > 0 AND offline_revenue > 0 THEN 'Omni'
                   WHEN online_revenue > 0 THEN 'Online'
                   WHEN offline_revenue > 0 THEN 'Offline' END AS label
    FROM ps_o
),
ch_cy_o AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS channel_ytd
    FROM lab_o WHERE yr = 'CY' AND scope = 'regular' GROUP BY customer_id
),
ch_py_o AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS py_channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS py_channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS py_channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS py_channel_ytd
    FROM lab_o WHERE yr = 'PY' AND scope = 'regular' GROUP BY customer_id
),
ch_kcy_o AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS known_channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS known_channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS known_channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS known_channel_ytd
    FROM lab_o WHERE yr = 'CY' AND scope = 'known' GROUP BY customer_id
),
ch_kpy_o AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS py_known_channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS py_known_channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS py_known_channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS py_known_channel_ytd
    FROM lab_o WHERE yr = 'PY' AND scope = 'known' GROUP BY customer_id
),
ps_n AS (
    SELECT e.customer_id, w.period, w.yr, w.scope,
           SUM(CASE WHEN e.is_online THEN e.net_amount ELSE 0 END) AS online_revenue,
           SUM(CASE WHEN NOT e.is_online THEN e.net_amount ELSE 0 END) AS offline_revenue
    FROM eligible e JOIN windows_n w ON e.date_value BETWEEN w.start_date AND w.end_date
    GROUP BY 1, 2, 3, 4
),
lab_n AS (
    SELECT *, CASE WHEN online_revenue > 0 AND offline_revenue > 0 THEN 'Omni'
                   WHEN online_revenue > 0 THEN 'Online'
                   WHEN offline_revenue > 0 THEN 'Offline' END AS label
    FROM ps_n
),
ch_cy_n AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS channel_ytd
    FROM lab_n WHERE yr = 'CY' AND scope = 'regular' GROUP BY customer_id
),
ch_py_n AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS py_channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS py_channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS py_channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS py_channel_ytd
    FROM lab_n WHERE yr = 'PY' AND scope = 'regular' GROUP BY customer_id
),
ch_kcy_n AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS known_channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS known_channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS known_channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS known_channel_ytd
    FROM lab_n WHERE yr = 'CY' AND scope = 'known' GROUP BY customer_id
),
ch_kpy_n AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS py_known_channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS py_known_channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS py_known_channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS py_known_channel_ytd
    FROM lab_n WHERE yr = 'PY' AND scope = 'known' GROUP BY customer_id
),
kpi_o AS (
    SELECT v.customer_id, v.first_purchase_date, v.first_purchase_season, v.first_season_purchase_key,
           v.first_season_revenue, v.family_segment, v.omni_segment, v.baby_revenue, v.is_valid_new_customer,
           channel_l12m,
           channel_fytd,
           channel_std,
           channel_ytd,
           py_channel_l12m,
           py_channel_fytd,
           py_channel_std,
           py_channel_ytd,
           known_channel_l12m,
           known_channel_fytd,
           known_channel_std,
           known_channel_ytd,
           py_known_channel_l12m,
           py_known_channel_fytd,
           py_known_channel_std,
           py_known_channel_ytd,
           TIMESTAMP '2021-10-11 06:00:00' AS last_updated
    FROM vnc v
    LEFT JOIN ch_cy_o USING (customer_id)
    LEFT JOIN ch_py_o USING (customer_id)
    LEFT JOIN ch_kcy_o USING (customer_id)
    LEFT JOIN ch_kpy_o USING (customer_id)
),
kpi_n AS (
    SELECT v.customer_id, v.first_purchase_date, v.first_purchase_season, v.first_season_purchase_key,
           v.first_season_revenue, v.family_segment, v.omni_segment, v.baby_revenue, v.is_valid_new_customer,
           channel_l12m,
           channel_fytd,
           channel_std,
           channel_ytd,
           py_channel_l12m,
           py_channel_fytd,
           py_channel_std,
           py_channel_ytd,
           known_channel_l12m,
           known_channel_fytd,
           known_channel_std,
           known_channel_ytd,
           py_known_channel_l12m,
           py_known_channel_fytd,
           py_known_channel_std,
           py_known_channel_ytd,
           TIMESTAMP '2021-10-18 06:00:00' AS last_updated
    FROM vnc v
    LEFT JOIN ch_cy_n USING (customer_id)
    LEFT JOIN ch_py_n USING (customer_id)
    LEFT JOIN ch_kcy_n USING (customer_id)
    LEFT JOIN ch_kpy_n USING (customer_id)
),
ko AS (SELECT DISTINCT customer_id, channel_l12m, channel_fytd, channel_std, channel_ytd, py_channel_l12m, py_channel_fytd, py_channel_std, py_channel_ytd, known_channel_l12m, known_channel_fytd, known_channel_std, known_channel_ytd, py_known_channel_l12m, py_known_channel_fytd, py_known_channel_std, py_known_channel_ytd FROM kpi_o),
kn AS (SELECT DISTINCT customer_id, channel_l12m, channel_fytd, channel_std, channel_ytd, py_channel_l12m, py_channel_fytd, py_channel_std, py_channel_ytd, known_channel_l12m, known_channel_fytd, known_channel_std, known_channel_ytd, py_known_channel_l12m, py_known_channel_fytd, py_known_channel_std, py_known_channel_ytd FROM kpi_n),
chg AS (
SELECT 'channel_l12m' AS label_column, o.channel_l12m AS old_label, n.channel_l12m AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'channel_fytd' AS label_column, o.channel_fytd AS old_label, n.channel_fytd AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'channel_std' AS label_column, o.channel_std AS old_label, n.channel_std AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'channel_ytd' AS label_column, o.channel_ytd AS old_label, n.channel_ytd AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'py_channel_l12m' AS label_column, o.py_channel_l12m AS old_label, n.py_channel_l12m AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'py_channel_fytd' AS label_column, o.py_channel_fytd AS old_label, n.py_channel_fytd AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'py_channel_std' AS label_column, o.py_channel_std AS old_label, n.py_channel_std AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'py_channel_ytd' AS label_column, o.py_channel_ytd AS old_label, n.py_channel_ytd AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'known_channel_l12m' AS label_column, o.known_channel_l12m AS old_label, n.known_channel_l12m AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'known_channel_fytd' AS label_column, o.known_channel_fytd AS old_label, n.known_channel_fytd AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'known_channel_std' AS label_column, o.known_channel_std AS old_label, n.known_channel_std AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'known_channel_ytd' AS label_column, o.known_channel_ytd AS old_label, n.known_channel_ytd AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'py_known_channel_l12m' AS label_column, o.py_known_channel_l12m AS old_label, n.py_known_channel_l12m AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'py_known_channel_fytd' AS label_column, o.py_known_channel_fytd AS old_label, n.py_known_channel_fytd AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'py_known_channel_std' AS label_column, o.py_known_channel_std AS old_label, n.py_known_channel_std AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
    UNION ALL SELECT 'py_known_channel_ytd' AS label_column, o.py_known_channel_ytd AS old_label, n.py_known_channel_ytd AS new_label, o.customer_id FROM ko o JOIN kn n USING (customer_id)
)
SELECT label_column, old_label, new_label, COUNT(DISTINCT customer_id) AS customers
FROM chg WHERE old_label IS DISTINCT FROM new_label GROUP BY 1, 2, 3
