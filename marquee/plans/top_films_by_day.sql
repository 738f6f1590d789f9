-- needs: priced_lines, film_of_event
SELECT report_date, CAST(day_rank AS INTEGER) AS day_rank, film_code, paid
FROM (
  SELECT report_date, film_code, paid,
         row_number() OVER (PARTITION BY report_date ORDER BY paid DESC, film_code ASC NULLS FIRST) AS day_rank
  FROM (SELECT CAST(p.starts_at AS DATE) AS report_date, f.film_code, count(*) AS paid
        FROM priced_lines p JOIN film_of_event f ON f.event_id = p.event_id
        WHERE p.paid AND p.starts_at IS NOT NULL
        GROUP BY 1, 2))
WHERE day_rank <= 5
