-- needs: showing_offers, movement_counts
SELECT DISTINCT o.distributor_code, o.film_code, o.screen_code, o.starts_at, o.price
FROM showing_offers o
WHERE NOT EXISTS (
  SELECT 1 FROM movement_counts m
  WHERE m.distributor_code = o.distributor_code AND m.film_code = o.film_code
    AND m.screen_code = o.screen_code AND m.starts_at = o.starts_at AND m.price = o.price)
