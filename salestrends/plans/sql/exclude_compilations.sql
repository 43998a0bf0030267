-- Sales whose artist is not a compilation name.
SELECT s.sale_id, a.artist_name
FROM sale s JOIN releases r ON s.release_id = r.release_id JOIN artists a ON r.artist_id = a.artist_id
WHERE a.artist_name NOT IN ('Various Artists', 'Various')
