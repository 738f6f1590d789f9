-- needs: matched_lines
SELECT ticket_id, film_code, screen_code, distributor_code, starts_at, is_voided, is_active, is_comp, price AS sale_price
FROM matched_lines
WHERE CAST(starts_at AS DATE) = DATE '2024-12-14'
  AND film_code = (SELECT arg_min_null(film_code, film_id) FROM films)
