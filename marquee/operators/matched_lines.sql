SELECT ti.ticket_id, ti.item_id, t.is_voided, t.is_active, t.is_comp, ci.showing_location_id, ci.tariff_id,
       s.starts_at, d.distributor_code, f.film_code, replace(sc.screen_code, '_', '') AS screen_code,
       sc.screen_code AS stored_screen_code, l.venue_id, tp.price
FROM (SELECT DISTINCT ticket_id, item_id FROM ticket_items) ti
JOIN tickets t ON t.ticket_id = ti.ticket_id
JOIN cart_items ci ON ci.item_id = ti.item_id
JOIN showing_locations sl ON sl.showing_location_id = ci.showing_location_id
JOIN showings s ON s.showing_id = sl.showing_id
JOIN films f ON f.event_id = s.event_id
JOIN distributors d ON d.distributor_id = f.distributor_id
JOIN locations l ON l.location_id = sl.location_id
JOIN screens sc ON sc.location_id = sl.location_id
JOIN tariff_prices tp ON tp.showing_location_id = ci.showing_location_id AND tp.tariff_id = ci.tariff_id
JOIN tariffs ta ON ta.tariff_id = tp.tariff_id
WHERE CAST(s.starts_at AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
