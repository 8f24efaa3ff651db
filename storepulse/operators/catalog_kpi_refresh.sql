-- over customers_kpi
fact_sales AS (
    SELECT * REPLACE (upper(rtrim(store_id, ' ')) AS store_id, upper(rtrim(data_source, ' ')) AS data_source) FROM fact_sales
),
dim_customer AS (SELECT * REPLACE (upper(rtrim(data_source, ' ')) AS data_source) FROM dim_customer),
dim_store AS (
    SELECT upper(rtrim(store_id, ' ')) AS store_id,
           coalesce(max(CASE WHEN upper(rtrim(data_source, ' ')) = 'MAIN' THEN 'MAIN' END), min(upper(rtrim(data_source, ' ')))) AS data_source,
           min(store_name) AS store_name
    FROM dim_store GROUP BY ALL HAVING true
),
dim_product AS (
    SELECT * REPLACE (upper(rtrim(department_code, ' ')) AS department_code, upper(rtrim(category_age_desc, ' ')) AS category_age_desc)
    FROM dim_product
),
customer_cards AS (SELECT * REPLACE (upper(rtrim(card_number, ' ')) AS card_number) FROM customer_cards)
