-- Sales per clock hour.
SELECT date_trunc('hour', sale_date AT TIME ZONE 'UTC') AS hour_start, count(*) AS units FROM sale GROUP BY 1
