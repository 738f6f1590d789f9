SELECT ti.ticket_id, ti.item_id, ci.showing_location_id, s.starts_at, sl.flat_price, t.is_voided
FROM (SELECT DISTINCT ticket_id, item_id FROM ticket_items) ti
JOIN tickets t ON t.ticket_id = ti.ticket_id
JOIN cart_items ci ON ci.item_id = ti.item_id
JOIN showing_locations sl ON sl.showing_location_id = ci.showing_location_id
JOIN showings s ON s.showing_id = sl.showing_id
WHERE CAST(s.starts_at AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
  AND sl.showing_location_id NOT IN (SELECT showing_location_id FROM tariff_prices)
  AND NOT coalesce(t.is_comp, false)
