-- All charts of the trends page for 2025-06-01 to 2025-06-26, both days included.
WITH s AS (
  SELECT sale_date AT TIME ZONE 'UTC' AS ts, CAST(sale_price AS DECIMAL(18,2)) AS price, release_id, country_id FROM sale
  WHERE sale_date AT TIME ZONE 'UTC' >= DATE '2025-06-01' AND sale_date AT TIME ZONE 'UTC' < DATE '2025-06-27'),
named AS (
  SELECT 'top_artists' AS chart, a.artist_name AS label, count(*) AS value
  FROM s JOIN releases r ON s.release_id = r.release_id JOIN artists a ON r.artist_id = a.artist_id
  WHERE a.artist_name NOT IN ('Various Artists', 'Various') GROUP BY 2
  UNION ALL
  SELECT 'top_genres', g.genre_name, sum(s.price)
  FROM s JOIN release_genres rg ON s.release_id = rg.release_id JOIN genres g ON rg.genre_id = g.genre_id GROUP BY 2
  UNION ALL
  SELECT 'top_countries', c.country_name, sum(s.price) FROM s JOIN countries c ON s.country_id = c.country_id GROUP BY 2)
SELECT chart, CAST(row_number() OVER (PARTITION BY chart ORDER BY value DESC, label) AS INTEGER) AS position, label,
       CAST(value AS DECIMAL(38,2)) AS value
FROM named QUALIFY position <= 5
UNION ALL
SELECT 'sales_per_hour', CAST(row_number() OVER (ORDER BY date_trunc('hour', ts)) AS INTEGER),
       strftime(date_trunc('hour', ts), '%Y-%m-%d %H:00'), CAST(count(*) AS DECIMAL(38,2))
FROM s GROUP BY date_trunc('hour', ts)
UNION ALL
SELECT 'release_types', t.type_id, t.name, CAST(count(r.release_id) AS DECIMAL(38,2))
FROM (VALUES (1, 'album'), (2, 'track')) t(type_id, name) LEFT JOIN releases r ON r.type_id = t.type_id GROUP BY t.type_id, t.name
