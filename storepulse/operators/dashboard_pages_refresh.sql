-- uses kpi_scorecard, customer_activity_history
WITH grid AS (
    SELECT *
    FROM (VALUES ('new'), ('reactivated'), ('lost'), ('known')) s(segment),
         (VALUES ('L12M'), ('FYTD'), ('STD'), ('YTD')) p(period),
         (VALUES ('All'), ('Online'), ('Offline'), ('Omni')) c(channel),
         (VALUES ('CY'), ('PY')) y("year")
),
members AS (
    SELECT 'new' AS segment, channel AS label, * FROM customer_activity_history WHERE is_new
    UNION ALL SELECT 'reactivated', channel, * FROM customer_activity_history WHERE is_reactivated
    UNION ALL SELECT 'lost', known_channel, * FROM customer_activity_history WHERE is_lost
    UNION ALL SELECT 'known', known_channel, * FROM customer_activity_history WHERE is_known
),
sums AS (
    SELECT g.segment, g.period, g.channel, g."year", CAST(COUNT(m.customer_id) AS DOUBLE) AS n,
           CAST(COALESCE(SUM(m.revenue), 0) AS DOUBLE) AS r, CAST(COALESCE(SUM(m.tickets), 0) AS DOUBLE) AS t,
           CAST(COALESCE(SUM(m.items), 0) AS DOUBLE) AS i
    FROM grid g LEFT JOIN members m
        ON m.segment = g.segment AND m.period = g.period AND m."year" = g."year" AND g.channel IN ('All', m.label)
    GROUP BY ALL
),
measures AS (
    SELECT segment, period, channel, "year",
           unnest(['customers', 'revenue', 'tickets', 'items', 'revenue_per_customer', 'revenue_per_ticket', 'items_per_ticket']) AS kpi,
           unnest([n, r, t, i, r / NULLIF(n, 0), r / NULLIF(t, 0), i / NULLIF(t, 0)]) AS v
    FROM sums
),
years AS (
    SELECT segment, period, channel, kpi, MAX(v) FILTER ("year" = 'CY') AS cy, MAX(v) FILTER ("year" = 'PY') AS py
    FROM measures GROUP BY ALL
)
SELECT 'all' AS segment, * FROM kpi_scorecard
UNION ALL
SELECT *, cy - py AS difference, 100 * (cy - py) / NULLIF(py, 0) AS pct_change FROM years
