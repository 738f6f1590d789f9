SELECT event_id, arg_min_null(film_code, film_id) AS film_code, arg_min_null(title, film_id) AS title,
       arg_min_null(format, film_id) AS format, count(*) AS versions
FROM films GROUP BY event_id
