-- first purchase mismatch
WITH obs AS (
    SELECT s.customer_id, MIN(d.date_value) AS observed
    FROM fact_sales s JOIN dim_date d ON d.date_key = s.transaction_date_key AND d.date_value IS NOT NULL
    GROUP BY 1
),
k AS (
    SELECT c.customer_id, c.first_purchase_date AS stored_first_purchase_date, o.observed AS observed_first_purchase_date,
           CASE WHEN c.first_purchase_date IS NULL AND o.observed IS NOT NULL THEN 'missing'
                WHEN c.first_purchase_date IS NOT NULL AND o.observed IS NULL THEN 'no_sales'
                WHEN c.first_purchase_date > o.observed THEN 'later'
                WHEN c.first_purchase_date < o.observed THEN 'earlier' END AS kind
    FROM dim_customer c LEFT JOIN obs o ON o.customer_id = c.customer_id
    WHERE c.customer_id > 0
)
SELECT * FROM k WHERE kind IS NOT NULL
