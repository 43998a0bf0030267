-- Transactions and revenue for every day between the first and last sale day.
WITH d AS (
  SELECT CAST(sale_date AT TIME ZONE 'UTC' AS DATE) AS sale_day, count(*) AS n,
         sum(CAST(sale_price AS DECIMAL(18,2))) AS rev
  FROM sale GROUP BY 1),
spine AS (
  SELECT CAST(unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS DATE) AS sale_day FROM d)
SELECT spine.sale_day, coalesce(n, 0) AS transactions, CAST(coalesce(rev, 0) AS DECIMAL(38,2)) AS revenue
FROM spine LEFT JOIN d USING (sale_day)
