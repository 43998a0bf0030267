-- Top five names by units over 2025-06-08 .. 2025-06-14.
WITH g AS (
  SELECT a.artist_name AS name, count(*) AS units
  FROM sale s JOIN releases r ON s.release_id = r.release_id JOIN artists a ON r.artist_id = a.artist_id
  WHERE s.sale_date AT TIME ZONE 'UTC' >= TIMESTAMP '2025-06-08 00:00:00'
    AND s.sale_date AT TIME ZONE 'UTC' < TIMESTAMP '2025-06-15 00:00:00' AND a.artist_name NOT IN ('Various Artists', 'Various')
  GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY units DESC, name ASC) AS INTEGER) AS rank FROM g)
SELECT rank, name, units FROM r WHERE rank <= 5
