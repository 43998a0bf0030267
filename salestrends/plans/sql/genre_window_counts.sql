-- Units per genre in the current and historic windows of every hourly tick (brute-force range join).
WITH ticks AS (SELECT unnest(generate_series(TIMESTAMP '2025-06-03 00:00:00', TIMESTAMP '2025-06-27 00:00:00', INTERVAL 1 HOUR)) AS tick),
sg AS (
  SELECT s.sale_date AT TIME ZONE 'UTC' AS ts, g.genre_name
  FROM sale s JOIN release_genres rg ON s.release_id = rg.release_id JOIN genres g ON rg.genre_id = g.genre_id),
gc AS (
  SELECT t.tick, sg.genre_name, count(*) AS current_units,
         count(*) FILTER (WHERE sg.ts <= t.tick - INTERVAL 60 MINUTE) AS historic_units
  FROM ticks t JOIN sg ON sg.ts >= t.tick - INTERVAL 2880 MINUTE AND sg.ts <= t.tick
  GROUP BY 1, 2)
SELECT tick, genre_name, current_units, historic_units FROM gc
