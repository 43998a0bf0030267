-- Each sale with its release, artist, type and country.
SELECT s.sale_id, s.sale_price, s.sale_date AT TIME ZONE 'UTC' AS sale_date, r.release_name, r.release_date,
       a.artist_name, CASE r.type_id WHEN 1 THEN 'album' ELSE 'track' END AS type_name, c.country_name
FROM sale s JOIN releases r ON s.release_id = r.release_id JOIN artists a ON r.artist_id = a.artist_id
JOIN countries c ON s.country_id = c.country_id
WHERE r.type_id IN (1, 2)
