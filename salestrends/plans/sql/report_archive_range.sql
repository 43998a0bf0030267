-- Archived totals of the reports dated 2025-06-08 .. 2025-06-14.
WITH s AS (SELECT CAST(sale_date AT TIME ZONE 'UTC' AS DATE) AS d, CAST(sale_price AS DECIMAL(18,2)) AS p FROM sale),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS report_date FROM s)
SELECT days.report_date, count(s.p) AS total_transactions, CAST(coalesce(sum(s.p), 0) AS DECIMAL(38,2)) AS total_sales
FROM days LEFT JOIN s ON s.d = days.report_date
WHERE days.report_date BETWEEN DATE '2025-06-08' AND DATE '2025-06-14'
GROUP BY 1
