-- Top three artists by revenue in each genre over the current window of every tick.
WITH ticks AS (SELECT unnest(generate_series(TIMESTAMP '2025-06-03 00:00:00', TIMESTAMP '2025-06-27 00:00:00', INTERVAL 1 HOUR)) AS tick),
sga AS (
  SELECT s.sale_date AT TIME ZONE 'UTC' AS ts, CAST(s.sale_price AS DECIMAL(18,2)) AS price, g.genre_name, a.artist_name
  FROM sale s JOIN releases r ON s.release_id = r.release_id JOIN artists a ON r.artist_id = a.artist_id
  JOIN release_genres rg ON s.release_id = rg.release_id JOIN genres g ON rg.genre_id = g.genre_id
  WHERE a.artist_name NOT IN ('Various Artists', 'Various')),
gar AS (
  SELECT t.tick, x.genre_name, x.artist_name, CAST(sum(x.price) AS DECIMAL(38,2)) AS total_sales
  FROM ticks t JOIN sga x ON x.ts >= t.tick - INTERVAL 2880 MINUTE AND x.ts <= t.tick
  GROUP BY 1, 2, 3),
gta AS (
  SELECT tick, genre_name, CAST(row_number() OVER (PARTITION BY tick, genre_name ORDER BY total_sales DESC, artist_name) AS INTEGER) AS rank,
         artist_name, total_sales
  FROM gar QUALIFY rank <= 3)
SELECT tick, genre_name, rank, artist_name, total_sales FROM gta
