-- channel current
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
ps AS (
    SELECT e.customer_id, w.period, w.yr, w.scope,
           SUM(CASE WHEN e.is_online THEN e.net_amount ELSE 0 END) AS online_revenue,
           SUM(CASE WHEN NOT e.is_online THEN e.net_amount ELSE 0 END) AS offline_revenue
    FROM eligible e JOIN windows w ON e.date_value BETWEEN w.start_date AND w.end_date
    GROUP BY 1, 2, 3, 4
),
lab AS (
    SELECT *, CASE WHEN online_revenue > 0 AND offline_revenue > 0 THEN 'Omni'
                   WHEN online_revenue > 0 THEN 'Online'
                   WHEN offline_revenue > 0 THEN 'Offline' END AS label
    FROM ps
),
ch_cy AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS channel_ytd
    FROM lab WHERE yr = 'CY' AND scope = 'regular' GROUP BY customer_id
),
ch_py AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS py_channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS py_channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS py_channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS py_channel_ytd
    FROM lab WHERE yr = 'PY' AND scope = 'regular' GROUP BY customer_id
),
ch_kcy AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS known_channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS known_channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS known_channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS known_channel_ytd
    FROM lab WHERE yr = 'CY' AND scope = 'known' GROUP BY customer_id
),
ch_kpy AS (
    SELECT customer_id,
           MAX(CASE WHEN period = 'L12M' THEN label END) AS py_known_channel_l12m,
           MAX(CASE WHEN period = 'FYTD' THEN label END) AS py_known_channel_fytd,
           MAX(CASE WHEN period = 'STD' THEN label END) AS py_known_channel_std,
           MAX(CASE WHEN period = 'YTD' THEN label END) AS py_known_channel_ytd
    FROM lab WHERE yr = 'PY' AND scope = 'known' GROUP BY customer_id
)
SELECT * FROM ch_cy
