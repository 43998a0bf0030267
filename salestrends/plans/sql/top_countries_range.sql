-- Top five names by revenue over 2025-06-08 .. 2025-06-14.
WITH g AS (
  SELECT c.country_name AS name, CAST(sum(CAST(s.sale_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
  FROM sale s JOIN countries c ON s.country_id = c.country_id
  WHERE s.sale_date AT TIME ZONE 'UTC' >= TIMESTAMP '2025-06-08 00:00:00'
    AND s.sale_date AT TIME ZONE 'UTC' < TIMESTAMP '2025-06-15 00:00:00' 
  GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, name ASC) AS INTEGER) AS rank FROM g)
SELECT rank, name, revenue FROM r WHERE rank <= 5
