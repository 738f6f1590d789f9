-- needs: priced_lines, film_of_event
SELECT CASE grouping(venue_id, screen_code, film_code) WHEN 7 THEN 'CHAIN' WHEN 3 THEN 'CINEMA' WHEN 1 THEN 'SCREEN' ELSE 'FILM' END AS level,
       month_start, venue_id, screen_code, film_code, count(*) AS paid,
       CAST(coalesce(sum(list_price), 0) AS DECIMAL(18,2)) AS gross, count(DISTINCT showing_id) AS showings
FROM (
  SELECT CAST(date_trunc('month', p.starts_at) AS DATE) AS month_start, l.venue_id,
         replace(sc.screen_code, '_', '') AS screen_code, f.film_code, p.list_price, p.showing_id
  FROM priced_lines p
  JOIN locations l ON l.location_id = p.location_id
  LEFT JOIN (SELECT * FROM screens QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY screen_id) = 1) sc
    ON sc.location_id = p.location_id
  LEFT JOIN film_of_event f ON f.event_id = p.event_id
  WHERE p.paid
)
GROUP BY GROUPING SETS ((month_start), (month_start, venue_id), (month_start, venue_id, screen_code),
                        (month_start, venue_id, screen_code, film_code))
