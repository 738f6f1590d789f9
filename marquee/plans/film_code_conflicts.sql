SELECT film_code, count(DISTINCT event_id) AS events,
       count(DISTINCT lower(regexp_replace(title, '^\s+|\s+$', '', 'g'))) AS titles,
       count(DISTINCT distributor_id) AS distributors
FROM films WHERE film_code IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT event_id) >= 2
