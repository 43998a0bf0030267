-- Followers of each genre.
SELECT g.genre_name, s.subscriber_email
FROM subscriber_genres sg JOIN subscribers s ON s.subscriber_id = sg.subscriber_id JOIN genres g ON g.genre_id = sg.genre_id
