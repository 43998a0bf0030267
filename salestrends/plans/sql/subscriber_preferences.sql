-- Each subscriber's flags and followed genre names.
SELECT s.subscriber_id, s.subscriber_email, coalesce(s.subscribe_alert, false) AS subscribe_alert,
       coalesce(s.subscribe_report, false) AS subscribe_report,
       coalesce((SELECT list(g.genre_name ORDER BY g.genre_name) FROM subscriber_genres sg JOIN genres g ON g.genre_id = sg.genre_id
                 WHERE sg.subscriber_id = s.subscriber_id), []) AS genres
FROM subscribers s
