SELECT event_id,
       CAST(coalesce(arg_min_null(author_pct, film_id), 0) AS DECIMAL(18,2)) AS author_pct,
       CAST(coalesce(arg_min_null(performer_pct, film_id), 0) AS DECIMAL(18,2)) AS performer_pct
FROM films GROUP BY event_id
