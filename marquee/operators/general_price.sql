-- needs: showing_offers
SELECT distributor_code, film_code, screen_code, starts_at,
       coalesce(max(CASE WHEN is_default THEN price END), max(price)) AS general_price
FROM showing_offers
GROUP BY ALL
