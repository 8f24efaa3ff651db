-- card exclusion impact
WITH cs AS (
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
)
SELECT customer_code AS dedupe_id, customer_id, COUNT(*) AS removed_lines,
       SUM(net_amount) AS removed_revenue
FROM cand WHERE customer_code IN (SELECT dedupe_id FROM dups) GROUP BY 1, 2
