-- Ticks whose current genre leader differs from the historic one.
WITH ticks AS (SELECT unnest(generate_series(TIMESTAMP '2025-06-03 00:00:00', TIMESTAMP '2025-06-27 00:00:00', INTERVAL 1 HOUR)) AS tick),
sg AS (
  SELECT s.sale_date AT TIME ZONE 'UTC' AS ts, g.genre_name
  FROM sale s JOIN release_genres rg ON s.release_id = rg.release_id JOIN genres g ON rg.genre_id = g.genre_id),
gc AS (
  SELECT t.tick, sg.genre_name, count(*) AS current_units,
         count(*) FILTER (WHERE sg.ts <= t.tick - INTERVAL 60 MINUTE) AS historic_units
  FROM ticks t JOIN sg ON sg.ts >= t.tick - INTERVAL 2880 MINUTE AND sg.ts <= t.tick
  GROUP BY 1, 2),
gl AS (
  SELECT t.tick,
         first(c.genre_name ORDER BY c.current_units DESC, c.genre_name) FILTER (WHERE c.current_units > 0) AS current_leader,
         first(c.genre_name ORDER BY c.historic_units DESC, c.genre_name) FILTER (WHERE c.historic_units > 0) AS historic_leader
  FROM ticks t LEFT JOIN gc c ON c.tick = t.tick GROUP BY t.tick)
SELECT tick, current_leader AS new_leader, historic_leader AS old_leader FROM gl
WHERE current_leader IS NOT NULL AND historic_leader IS NOT NULL AND current_leader <> historic_leader
