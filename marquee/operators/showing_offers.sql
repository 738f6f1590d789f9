SELECT DISTINCT d.distributor_code, f.film_code, replace(sc.screen_code, '_', '') AS screen_code, s.starts_at,
       CAST(CASE WHEN tp.tariff_price_id IS NOT NULL THEN tp.price ELSE sl.flat_price END AS DECIMAL(18,2)) AS price,
       t.is_default,
       CASE WHEN upper(substr(t.description, 1, 3)) IN ('MAY', 'GEN') THEN 'R'
            WHEN upper(substr(t.description, 1, 3)) = 'MEN' THEN 'S'
            WHEN upper(substr(t.description, 1, 3)) = 'JUB' THEN 'Q' END AS tariff_letter
FROM showings s
JOIN films f ON f.event_id = s.event_id
JOIN distributors d ON d.distributor_id = f.distributor_id
JOIN showing_locations sl ON sl.showing_id = s.showing_id
JOIN locations l ON l.location_id = sl.location_id
JOIN screens sc ON sc.location_id = sl.location_id
LEFT JOIN tariff_prices tp ON tp.showing_location_id = sl.showing_location_id
LEFT JOIN tariffs t ON t.tariff_id = tp.tariff_id
WHERE CAST(s.starts_at AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
  AND CASE WHEN tp.tariff_price_id IS NOT NULL THEN tp.price ELSE sl.flat_price END > 0
