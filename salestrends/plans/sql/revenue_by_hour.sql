-- Revenue by UTC day and hour of day.
SELECT CAST(sale_date AT TIME ZONE 'UTC' AS DATE) AS sale_day, CAST(hour(sale_date AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(sum(CAST(sale_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM sale GROUP BY 1, 2
