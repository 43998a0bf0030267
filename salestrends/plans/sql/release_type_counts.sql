-- Number of releases of each type.
SELECT t.type_name, count(r.release_id) AS releases
FROM (VALUES (1, 'album'), (2, 'track')) t(type_id, type_name) LEFT JOIN releases r ON r.type_id = t.type_id
GROUP BY t.type_name
