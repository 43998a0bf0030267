-- Every alert addressed: leader changes to alert subscribers, growth to the genre's followers.
WITH ticks AS (SELECT unnest(generate_series(TIMESTAMP '2025-06-03 00:00:00', TIMESTAMP '2025-06-27 00:00:00', INTERVAL 1 HOUR)) AS tick),
sg AS (
  SELECT s.sale_date AT TIME ZONE 'UTC' AS ts, g.genre_name
  FROM sale s JOIN release_genres rg ON s.release_id = rg.release_id JOIN genres g ON rg.genre_id = g.genre_id),
gc AS (
  SELECT t.tick, sg.genre_name, count(*) AS current_units,
         count(*) FILTER (WHERE sg.ts <= t.tick - INTERVAL 60 MINUTE) AS historic_units
  FROM ticks t JOIN sg ON sg.ts >= t.tick - INTERVAL 2880 MINUTE AND sg.ts <= t.tick
  GROUP BY 1, 2),
sa AS (
  SELECT s.sale_date AT TIME ZONE 'UTC' AS ts, a.artist_name
  FROM sale s JOIN releases r ON s.release_id = r.release_id JOIN artists a ON r.artist_id = a.artist_id
  WHERE a.artist_name NOT IN ('Various Artists', 'Various')),
ac AS (
  SELECT t.tick, sa.artist_name AS name, count(*) AS current_units,
         count(*) FILTER (WHERE sa.ts <= t.tick - INTERVAL 60 MINUTE) AS historic_units
  FROM ticks t JOIN sa ON sa.ts >= t.tick - INTERVAL 2880 MINUTE AND sa.ts <= t.tick
  GROUP BY 1, 2),
gl AS (
  SELECT t.tick,
         first(c.genre_name ORDER BY c.current_units DESC, c.genre_name) FILTER (WHERE c.current_units > 0) AS current_leader,
         first(c.genre_name ORDER BY c.historic_units DESC, c.genre_name) FILTER (WHERE c.historic_units > 0) AS historic_leader
  FROM ticks t LEFT JOIN gc c ON c.tick = t.tick GROUP BY t.tick),
al AS (
  SELECT t.tick,
         first(c.name ORDER BY c.current_units DESC, c.name) FILTER (WHERE c.current_units > 0) AS current_leader,
         first(c.name ORDER BY c.historic_units DESC, c.name) FILTER (WHERE c.historic_units > 0) AS historic_leader
  FROM ticks t LEFT JOIN ac c ON c.tick = t.tick GROUP BY t.tick),
growth AS (
  SELECT c.tick, c.genre_name, 100.0 * (c.current_units - c.historic_units) / c.historic_units AS sales_delta
  FROM gc c
  WHERE c.historic_units > 0
    AND c.genre_name IN (SELECT g.genre_name FROM genres g JOIN subscriber_genres sg2 ON g.genre_id = sg2.genre_id)
    AND 100.0 * (c.current_units - c.historic_units) / c.historic_units > 20),
alerts AS (
  SELECT 'artist_change' AS kind, tick, current_leader AS topic FROM al
  WHERE current_leader IS NOT NULL AND historic_leader IS NOT NULL AND current_leader <> historic_leader
  UNION ALL
  SELECT 'genre_change', tick, current_leader FROM gl
  WHERE current_leader IS NOT NULL AND historic_leader IS NOT NULL AND current_leader <> historic_leader),
routed AS (
  SELECT a.kind, a.tick, a.topic, s.subscriber_email AS recipient
  FROM alerts a JOIN subscribers s ON coalesce(s.subscribe_alert, false)
  UNION
  SELECT 'genre_growth', g.tick, g.genre_name, s.subscriber_email
  FROM growth g JOIN genres ge ON ge.genre_name = g.genre_name
  JOIN subscriber_genres sg3 ON sg3.genre_id = ge.genre_id JOIN subscribers s ON s.subscriber_id = sg3.subscriber_id)
SELECT DISTINCT kind, tick, topic, recipient FROM routed
