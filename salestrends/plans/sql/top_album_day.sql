-- Top 1 names by revenue for each sale day.
WITH g AS (
  SELECT CAST(s.sale_date AT TIME ZONE 'UTC' AS DATE) AS sale_day, r.release_name AS name,
         CAST(sum(CAST(s.sale_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
  FROM sale s JOIN releases r ON s.release_id = r.release_id
  WHERE TRUE AND r.type_id = 1
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sale_day ORDER BY revenue DESC, name ASC) AS INTEGER) AS rank FROM g)
SELECT sale_day, rank, name, revenue FROM r WHERE rank <= 1
