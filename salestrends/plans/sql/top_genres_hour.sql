-- Five genres with most sales in each clock hour (UTC).
SELECT date_trunc('hour', s.sale_date AT TIME ZONE 'UTC') AS hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, g.genre_name) AS INTEGER) AS rank,
       g.genre_name AS name, count(*) AS units
FROM sale s JOIN release_genres rg ON s.release_id = rg.release_id JOIN genres g ON rg.genre_id = g.genre_id
GROUP BY 1, g.genre_name
QUALIFY rank <= 5
