-- needs: priced_lines, film_of_event
SELECT f.film_code, CAST(date_trunc('week', p.starts_at) AS DATE) AS week_start,
       count(*) AS paid, CAST(sum(p.list_price) AS DECIMAL(18,2)) AS gross,
       count(DISTINCT p.showing_id) AS showings
FROM priced_lines p JOIN film_of_event f ON f.event_id = p.event_id
WHERE p.paid AND p.starts_at IS NOT NULL
GROUP BY 1, 2
