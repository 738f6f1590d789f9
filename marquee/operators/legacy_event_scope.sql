WITH codes AS (
  SELECT event_id, film_code,
         CASE WHEN regexp_full_match(trim(film_code), '[+-]?[0-9]+') THEN TRY_CAST(trim(film_code) AS BIGINT) END AS code_number
  FROM (SELECT event_id, min(film_code) AS film_code FROM films GROUP BY event_id))
SELECT a.event_id, b.event_id AS scoped_event_id, a.code_number
FROM codes a JOIN codes b ON b.code_number = a.code_number
WHERE a.code_number > 0
UNION ALL
SELECT a.event_id, e.event_id, a.code_number
FROM codes a CROSS JOIN (SELECT DISTINCT event_id FROM films) e
WHERE a.code_number IS NULL OR a.code_number <= 0
