-- dropped line report
WITH f AS (
    SELECT s.net_amount,
           s.customer_id <= 0 AS anonymous,
           s.quantity <= 0 AS non_positive_quantity,
           s.data_source IS NULL OR s.data_source = 'EXCLUDE' AS excluded_source,
           s.transaction_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_value IS NOT NULL) AS unknown_date,
           s.store_id NOT IN (SELECT store_id FROM dim_store) AS unknown_store
    FROM fact_sales s
),
r AS (
    SELECT 'all' AS reason, TRUE AS hit, net_amount FROM f
    UNION ALL SELECT 'anonymous', anonymous, net_amount FROM f
    UNION ALL SELECT 'non_positive_quantity', non_positive_quantity, net_amount FROM f
    UNION ALL SELECT 'excluded_source', excluded_source, net_amount FROM f
    UNION ALL SELECT 'unknown_date', unknown_date, net_amount FROM f
    UNION ALL SELECT 'unknown_store', unknown_store, net_amount FROM f
    UNION ALL SELECT 'eligible', NOT (anonymous OR non_positive_quantity OR excluded_source OR unknown_date OR unknown_store), net_amount FROM f
)
SELECT reason, COUNT(*) FILTER (WHERE hit) AS lines, COALESCE(SUM(net_amount) FILTER (WHERE hit), 0) AS net_amount
FROM r GROUP BY reason
