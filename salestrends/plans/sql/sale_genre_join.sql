-- Every sale fanned out to the genres of its release.
SELECT s.sale_id, g.genre_name, s.sale_price, s.sale_date AT TIME ZONE 'UTC' AS sale_date
FROM sale s JOIN release_genres rg ON s.release_id = rg.release_id JOIN genres g ON rg.genre_id = g.genre_id
