-- Every artist ranked by revenue within each day, compilations excluded.
WITH g AS (
  SELECT CAST(s.sale_date AT TIME ZONE 'UTC' AS DATE) AS sale_day, a.artist_name AS name,
         CAST(sum(CAST(s.sale_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
  FROM sale s JOIN releases r ON s.release_id = r.release_id JOIN artists a ON r.artist_id = a.artist_id
  WHERE a.artist_name NOT IN ('Various Artists', 'Various')
  GROUP BY 1, 2)
SELECT sale_day, name, revenue,
       CAST(row_number() OVER (PARTITION BY sale_day ORDER BY revenue DESC, name ASC) AS INTEGER) AS rank
FROM g
