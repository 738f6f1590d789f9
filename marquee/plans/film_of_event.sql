SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY film_id) = 1
