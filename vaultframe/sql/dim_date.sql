-- needs: sat_order_core
WITH days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d FROM sat_order_core)
SELECT d AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       strftime(d, '%Y-%m') AS year_month, strftime(d, '%b') AS month_name, CAST(isodow(d) AS INTEGER) AS day_of_week,
       strftime(d, '%a') AS day_name, isodow(d) IN (6, 7) AS is_weekend
FROM days WHERE d IS NOT NULL
