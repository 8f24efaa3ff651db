-- retail calendar
WITH days AS (SELECT DISTINCT date_value FROM dim_date WHERE date_value IS NOT NULL),
f AS (SELECT date_value, CASE WHEN month(date_value) >= 2 THEN year(date_value) ELSE year(date_value) - 1 END AS fiscal_year,
             month(date_value) BETWEEN 2 AND 7 AS summer FROM days)
SELECT date_value, CAST(strftime(date_value, '%Y%m%d') AS INTEGER) AS date_key, fiscal_year,
       CASE WHEN summer THEN 'Summer' ELSE 'Winter' END AS season_name,
       CAST(fiscal_year * 100 + CASE WHEN summer THEN 1 ELSE 2 END AS INTEGER) AS season_id
FROM f
