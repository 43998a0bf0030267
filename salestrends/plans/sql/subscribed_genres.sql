-- Genres with at least one follower.
SELECT g.genre_id, g.genre_name, count(DISTINCT sg.subscriber_id) AS followers
FROM genres g JOIN subscriber_genres sg ON sg.genre_id = g.genre_id GROUP BY 1, 2
