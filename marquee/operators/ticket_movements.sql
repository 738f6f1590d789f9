-- needs: matched_lines, general_price
SELECT m.ticket_id, m.movement, m.distributor_code, m.film_code, m.screen_code, m.starts_at,
       CAST(CASE WHEN m.movement = 'COMP' AND g.general_price IS NOT NULL THEN g.general_price ELSE m.price END AS DECIMAL(18,2)) AS price
FROM (
  SELECT ticket_id, distributor_code, film_code, screen_code, starts_at, price,
         CASE WHEN is_voided = false AND is_comp = true THEN 'COMP' ELSE 'SALE' END AS movement
  FROM matched_lines WHERE coalesce(NOT (is_voided AND is_comp), false)
  UNION ALL
  SELECT ticket_id, distributor_code, film_code, screen_code, starts_at, price, 'REFUND'
  FROM matched_lines WHERE coalesce(NOT (is_voided AND is_comp), false) AND is_voided = true
) m
LEFT JOIN general_price g USING (distributor_code, film_code, screen_code, starts_at)
