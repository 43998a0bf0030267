-- The daily report for every day from the first to the last sale day.
WITH s AS (
  SELECT CAST(sale_date AT TIME ZONE 'UTC' AS DATE) AS d, CAST(hour(sale_date AT TIME ZONE 'UTC') AS INTEGER) AS h,
         CAST(sale_price AS DECIMAL(18,2)) AS p, release_id, country_id FROM sale),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS report_date FROM s),
tot AS (SELECT d, count(*) AS n, sum(p) AS rev FROM s GROUP BY d),
named AS (
  SELECT 'genre' AS board, s.d, g.genre_name AS name, s.p FROM s
    JOIN release_genres rg ON rg.release_id = s.release_id JOIN genres g ON g.genre_id = rg.genre_id
  UNION ALL
  SELECT 'artist', s.d, a.artist_name, s.p FROM s
    JOIN releases r ON r.release_id = s.release_id JOIN artists a ON a.artist_id = r.artist_id
    WHERE a.artist_name NOT IN ('Various Artists', 'Various')
  UNION ALL
  SELECT 'region', s.d, c.country_name, s.p FROM s JOIN countries c ON c.country_id = s.country_id
  UNION ALL
  SELECT 'album', s.d, r.release_name, s.p FROM s JOIN releases r ON r.release_id = s.release_id WHERE r.type_id = 1
  UNION ALL
  SELECT 'track', s.d, r.release_name, s.p FROM s JOIN releases r ON r.release_id = s.release_id WHERE r.type_id = 2),
boards AS (
  SELECT board, d, list({'name': name, 'revenue': CAST(rev AS DECIMAL(38,2))} ORDER BY rev DESC, name) AS l
  FROM (SELECT board, d, name, sum(p) AS rev FROM named GROUP BY 1, 2, 3) GROUP BY 1, 2),
hrs AS (
  SELECT d, list({'hour': h, 'revenue': CAST(rev AS DECIMAL(38,2))} ORDER BY h) AS l
  FROM (SELECT d, h, sum(p) AS rev FROM s GROUP BY 1, 2) GROUP BY d)
SELECT days.report_date,
       coalesce(tot.n, 0) AS total_transactions,
       CAST(coalesce(tot.rev, 0) AS DECIMAL(38,2)) AS total_sales,
       coalesce(list_slice(bg.l, 1, 5), []) AS top_genres,
       coalesce(list_slice(ba.l, 1, 5), []) AS top_artists,
       coalesce(list_slice(br.l, 1, 5), []) AS top_regions,
       coalesce(hrs.l, []) AS sales_over_time,
       coalesce(bg.l[1], {'name': 'N/A', 'revenue': CAST(0 AS DECIMAL(38,2))}) AS top_genre,
       coalesce(ba.l[1], {'name': 'N/A', 'revenue': CAST(0 AS DECIMAL(38,2))}) AS top_artist,
       coalesce(bal.l[1], {'name': 'N/A', 'revenue': CAST(0 AS DECIMAL(38,2))}) AS top_album,
       coalesce(bt.l[1], {'name': 'N/A', 'revenue': CAST(0 AS DECIMAL(38,2))}) AS top_track
FROM days
LEFT JOIN tot ON tot.d = days.report_date
LEFT JOIN boards bg ON bg.board = 'genre' AND bg.d = days.report_date
LEFT JOIN boards ba ON ba.board = 'artist' AND ba.d = days.report_date
LEFT JOIN boards br ON br.board = 'region' AND br.d = days.report_date
LEFT JOIN boards bal ON bal.board = 'album' AND bal.d = days.report_date
LEFT JOIN boards bt ON bt.board = 'track' AND bt.d = days.report_date
LEFT JOIN hrs ON hrs.d = days.report_date
