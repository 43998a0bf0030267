-- Every report day paired with every address opted in to reports.
WITH s AS (SELECT CAST(sale_date AT TIME ZONE 'UTC' AS DATE) AS d FROM sale),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS report_date FROM s)
SELECT days.report_date, sub.subscriber_email, 'Daily Sales Report' AS subject
FROM days JOIN subscribers sub ON coalesce(sub.subscribe_report, false)
