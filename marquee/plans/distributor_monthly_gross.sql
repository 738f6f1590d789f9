-- needs: priced_lines, film_of_event
SELECT f.distributor_id, CAST(date_trunc('month', p.starts_at) AS DATE) AS month_start,
       count(*) AS paid, CAST(sum(p.list_price) AS DECIMAL(18,2)) AS gross,
       count(DISTINCT f.film_code) AS films
FROM priced_lines p JOIN film_of_event f ON f.event_id = p.event_id
WHERE p.paid AND p.starts_at IS NOT NULL
GROUP BY 1, 2
