-- Units, revenue and on-the-hour sales by hour, release and country.
SELECT date_trunc('hour', sale_date AT TIME ZONE 'UTC') AS hour_start, release_id, country_id, count(*) AS units,
       CAST(sum(CAST(sale_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue,
       count(*) FILTER (WHERE sale_date AT TIME ZONE 'UTC' = date_trunc('hour', sale_date AT TIME ZONE 'UTC')) AS on_the_hour
FROM sale GROUP BY 1, 2, 3
