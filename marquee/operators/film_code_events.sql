SELECT film_code, min(event_id) AS event_id, count(DISTINCT event_id) AS events
FROM films WHERE film_code IS NOT NULL GROUP BY film_code
