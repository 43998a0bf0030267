-- Sales per clock hour over 2025-06-08 .. 2025-06-14.
SELECT date_trunc('hour', sale_date AT TIME ZONE 'UTC') AS hour_start, count(*) AS units
FROM sale
WHERE sale_date AT TIME ZONE 'UTC' >= TIMESTAMP '2025-06-08 00:00:00' AND sale_date AT TIME ZONE 'UTC' < TIMESTAMP '2025-06-15 00:00:00'
GROUP BY 1
