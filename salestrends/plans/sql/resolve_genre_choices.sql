-- Chosen genre names resolved to IDs in request order (first occurrence); unknown names reported.
WITH r AS (SELECT DISTINCT ON (seq) seq, genres FROM subscription_requests WHERE genres IS NOT NULL),
e AS (SELECT r.seq, u.pos, u.name FROM r, LATERAL (SELECT unnest(r.genres) AS name, generate_subscripts(r.genres, 1) AS pos) u),
j AS (SELECT e.seq, e.pos, e.name, g.genre_id FROM e LEFT JOIN genres g ON g.genre_name = e.name),
firsts AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY seq, coalesce(CAST(genre_id AS VARCHAR), 'name:' || name) ORDER BY pos) = 1)
SELECT r.seq,
       coalesce((SELECT list(f.genre_id ORDER BY f.pos) FROM firsts f WHERE f.seq = r.seq AND f.genre_id IS NOT NULL), []) AS genre_ids,
       coalesce((SELECT list(f.name ORDER BY f.pos) FROM firsts f WHERE f.seq = r.seq AND f.genre_id IS NULL), []) AS unknown
FROM r
