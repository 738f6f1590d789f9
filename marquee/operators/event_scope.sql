WITH codes AS (SELECT event_id, min(film_code) AS film_code FROM films GROUP BY event_id)
SELECT a.event_id, b.event_id AS scoped_event_id, a.film_code
FROM codes a JOIN codes b ON b.film_code = a.film_code
WHERE a.film_code IS NOT NULL AND a.film_code <> ''
UNION ALL
SELECT a.event_id, e.event_id, a.film_code
FROM codes a CROSS JOIN (SELECT DISTINCT event_id FROM films) e
WHERE a.film_code IS NULL OR a.film_code = ''
