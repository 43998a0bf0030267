-- Ticks whose current artist leader differs from the historic one.
WITH ticks AS (SELECT unnest(generate_series(TIMESTAMP '2025-06-03 00:00:00', TIMESTAMP '2025-06-27 00:00:00', INTERVAL 1 HOUR)) AS tick),
sa AS (
  SELECT s.sale_date AT TIME ZONE 'UTC' AS ts, a.artist_name
  FROM sale s JOIN releases r ON s.release_id = r.release_id JOIN artists a ON r.artist_id = a.artist_id
  WHERE a.artist_name NOT IN ('Various Artists', 'Various')),
ac AS (
  SELECT t.tick, sa.artist_name AS name, count(*) AS current_units,
         count(*) FILTER (WHERE sa.ts <= t.tick - INTERVAL 60 MINUTE) AS historic_units
  FROM ticks t JOIN sa ON sa.ts >= t.tick - INTERVAL 2880 MINUTE AND sa.ts <= t.tick
  GROUP BY 1, 2),
al AS (
  SELECT t.tick,
         first(c.name ORDER BY c.current_units DESC, c.name) FILTER (WHERE c.current_units > 0) AS current_leader,
         first(c.name ORDER BY c.historic_units DESC, c.name) FILTER (WHERE c.historic_units > 0) AS historic_leader
  FROM ticks t LEFT JOIN ac c ON c.tick = t.tick GROUP BY t.tick)
SELECT tick, current_leader AS new_leader, historic_leader AS old_leader FROM al
WHERE current_leader IS NOT NULL AND historic_leader IS NOT NULL AND current_leader <> historic_leader
