-- Album and track sales.
SELECT s.sale_id, CASE r.type_id WHEN 1 THEN 'album' ELSE 'track' END AS type_name
FROM sale s JOIN releases r ON s.release_id = r.release_id WHERE r.type_id IN (1, 2)
