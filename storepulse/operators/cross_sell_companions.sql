-- uses eligible_sales
WITH items AS (SELECT DISTINCT customer_id, transaction_id, product_id FROM eligible_sales),
sold AS (SELECT product_id, COUNT(*) AS n FROM items GROUP BY ALL),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS tickets_together
    FROM items a JOIN items b USING (customer_id, transaction_id)
    WHERE a.product_id <> b.product_id GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY tickets_together DESC, companion_id) AS INT) AS rank FROM pairs
)
SELECT r.product_id, r.rank, r.companion_id, r.tickets_together, r.tickets_together / p.n AS confidence,
       (r.tickets_together / p.n) / (c.n / (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, transaction_id FROM items))) AS lift
FROM ranked r JOIN sold p ON p.product_id = r.product_id JOIN sold c ON c.product_id = r.companion_id
WHERE r.rank <= 10
