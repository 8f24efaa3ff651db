-- uses eligible_sales
SELECT customer_id, CAST(date_trunc('month', date_value) AS DATE) AS month,
       CAST(bit_or(1 << (day(date_value) - 1)) AS INTEGER) AS day_bits
FROM eligible_sales
GROUP BY ALL
