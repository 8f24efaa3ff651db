-- uses eligible_sales
WITH buyers AS (
    SELECT customer_id, date_diff('day', MAX(date_value), DATE '2021-10-15') AS recency_days,
           COUNT(DISTINCT transaction_id) AS frequency, SUM(net_amount) AS monetary
    FROM eligible_sales WHERE date_value BETWEEN DATE '2020-10-15' AND DATE '2021-10-15'
    GROUP BY customer_id
)
SELECT customer_id, CAST(recency_days AS INT) AS recency_days, frequency, CAST(monetary AS DECIMAL(28, 2)) AS monetary,
       CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INT) AS r_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY frequency) - 1) // COUNT(*) OVER () AS INT) AS f_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY monetary) - 1) // COUNT(*) OVER () AS INT) AS m_score
FROM buyers
