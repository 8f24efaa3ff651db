-- uses eligible_sales
WITH windows(period, year, start_date, end_date) AS (
    VALUES ('L12M', 'CY', DATE '2020-10-15', DATE '2021-10-15'), ('L12M', 'PY', DATE '2019-10-15', DATE '2020-10-15'),
           ('FYTD', 'CY', DATE '2021-02-01', DATE '2021-10-15'), ('FYTD', 'PY', DATE '2020-02-01', DATE '2020-10-15'),
           ('STD', 'CY', DATE '2021-08-01', DATE '2021-10-15'), ('STD', 'PY', DATE '2020-08-01', DATE '2020-10-15'),
           ('YTD', 'CY', DATE '2021-01-01', DATE '2021-10-15'), ('YTD', 'PY', DATE '2020-01-01', DATE '2020-10-15')
),
mix AS (
    SELECT w.period, w.year, p.department_code, p.category_age_desc,
           SUM(s.net_amount) AS revenue, SUM(s.quantity) AS items
    FROM eligible_sales s
    JOIN windows w ON s.date_value BETWEEN w.start_date AND w.end_date
    LEFT JOIN dim_product p USING (product_id)
    GROUP BY ALL
)
SELECT period, year, department_code, category_age_desc,
       CAST(revenue AS DECIMAL(28, 2)) AS revenue, CAST(items AS BIGINT) AS items,
       CAST(revenue AS DOUBLE) / items AS revenue_per_item,
       CAST(items AS DOUBLE) / SUM(items) OVER (PARTITION BY period, year) AS item_share
FROM mix
