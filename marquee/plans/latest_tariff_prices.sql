SELECT s.event_id, tp.tariff_id, max(tp.tariff_price_id) AS tariff_price_id,
       arg_max_null(tp.price, tp.tariff_price_id) AS latest_price
FROM tariff_prices tp
JOIN showing_locations sl ON sl.showing_location_id = tp.showing_location_id
JOIN showings s ON s.showing_id = sl.showing_id
WHERE tp.tariff_id IN (SELECT tariff_id FROM tariffs) AND s.starts_at >= TIMESTAMP '2024-11-01 00:00:00'
GROUP BY 1, 2
