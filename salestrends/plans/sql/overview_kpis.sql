-- Per day: revenue and the leading genre, country, artist, track and album.
WITH s AS (
  SELECT CAST(sale_date AT TIME ZONE 'UTC' AS DATE) AS d, CAST(sale_price AS DECIMAL(18,2)) AS p, release_id, country_id FROM sale),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS sale_day FROM s),
tot AS (SELECT d, sum(p) AS rev FROM s GROUP BY d),
named AS (
  SELECT 'genre' AS board, s.d, g.genre_name AS name, s.p FROM s
    JOIN release_genres rg ON rg.release_id = s.release_id JOIN genres g ON g.genre_id = rg.genre_id
  UNION ALL
  SELECT 'artist', s.d, a.artist_name, s.p FROM s
    JOIN releases r ON r.release_id = s.release_id JOIN artists a ON a.artist_id = r.artist_id
    WHERE a.artist_name NOT IN ('Various Artists', 'Various')
  UNION ALL
  SELECT 'country', s.d, c.country_name, s.p FROM s JOIN countries c ON c.country_id = s.country_id
  UNION ALL
  SELECT 'album', s.d, r.release_name, s.p FROM s JOIN releases r ON r.release_id = s.release_id WHERE r.type_id = 1
  UNION ALL
  SELECT 'track', s.d, r.release_name, s.p FROM s JOIN releases r ON r.release_id = s.release_id WHERE r.type_id = 2),
leaders AS (
  SELECT board, d, first(name ORDER BY rev DESC, name) AS name
  FROM (SELECT board, d, name, sum(p) AS rev FROM named GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT days.sale_day, CAST(coalesce(tot.rev, 0) AS DECIMAL(38,2)) AS revenue,
       coalesce(lg.name, 'N/A') AS top_genre, coalesce(lc.name, 'N/A') AS top_country,
       coalesce(la.name, 'N/A') AS top_artist, coalesce(lt.name, 'N/A') AS top_track, coalesce(lal.name, 'N/A') AS top_album
FROM days
LEFT JOIN tot ON tot.d = days.sale_day
LEFT JOIN leaders lg ON lg.board = 'genre' AND lg.d = days.sale_day
LEFT JOIN leaders lc ON lc.board = 'country' AND lc.d = days.sale_day
LEFT JOIN leaders la ON la.board = 'artist' AND la.d = days.sale_day
LEFT JOIN leaders lt ON lt.board = 'track' AND lt.d = days.sale_day
LEFT JOIN leaders lal ON lal.board = 'album' AND lal.d = days.sale_day
