-- period windows
WITH days AS (SELECT DISTINCT as_of FROM refresh_schedule),
anchors AS (
    SELECT as_of, 'CY' AS yr, as_of AS a FROM days
    UNION ALL SELECT as_of, 'PY', CAST(as_of - INTERVAL 12 MONTH AS DATE) FROM days
),
starts AS (
    SELECT as_of, yr, a, 'L12M' AS period, CAST(a - INTERVAL 12 MONTH AS DATE) AS s FROM anchors
    UNION ALL SELECT as_of, yr, a, 'FYTD',
        CASE WHEN month(a) >= 2 THEN make_date(year(a), 2, 1) ELSE make_date(year(a) - 1, 2, 1) END FROM anchors
    UNION ALL SELECT as_of, yr, a, 'STD',
        CASE WHEN month(a) >= 8 THEN make_date(year(a), 8, 1)
             WHEN month(a) >= 2 THEN make_date(year(a), 2, 1)
             ELSE make_date(year(a) - 1, 8, 1) END FROM anchors
    UNION ALL SELECT as_of, yr, a, 'YTD', make_date(year(a), 1, 1) FROM anchors
)
SELECT as_of, period, yr AS "year", 'regular' AS scope, s AS start_date, a AS end_date FROM starts
UNION ALL
SELECT as_of, period, yr, 'known', CAST(s - INTERVAL 12 MONTH AS DATE), a FROM starts
