-- UTC calendar fields of each sale.
SELECT sale_id, CAST(sale_date AT TIME ZONE 'UTC' AS DATE) AS sale_day,
       CAST(year(sale_date AT TIME ZONE 'UTC') AS INTEGER) AS sale_year,
       CAST(month(sale_date AT TIME ZONE 'UTC') AS INTEGER) AS sale_month,
       CAST(hour(sale_date AT TIME ZONE 'UTC') AS INTEGER) AS sale_hour
FROM sale
