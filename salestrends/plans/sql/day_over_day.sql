-- Percent change of revenue and transactions against the previous calendar day.
WITH s AS (SELECT CAST(sale_date AT TIME ZONE 'UTC' AS DATE) AS d, CAST(sale_price AS DECIMAL(18,2)) AS p FROM sale),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS report_date FROM s),
tot AS (SELECT days.report_date, coalesce(count(s.p), 0) AS n, coalesce(sum(s.p), 0) AS rev
        FROM days LEFT JOIN s ON s.d = days.report_date GROUP BY 1)
SELECT c.report_date,
       CASE WHEN p.rev IS NULL OR p.rev = 0 THEN 0.0 ELSE 100.0 * (CAST(c.rev AS DOUBLE) - CAST(p.rev AS DOUBLE)) / CAST(p.rev AS DOUBLE) END AS revenue_change_pct,
       CASE WHEN p.n IS NULL OR p.n = 0 THEN 0.0 ELSE 100.0 * (c.n - p.n) / p.n END AS transactions_change_pct
FROM tot c LEFT JOIN tot p ON p.report_date = c.report_date - INTERVAL 1 DAY
