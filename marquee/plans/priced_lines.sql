SELECT ti.ticket_id, ti.item_id, t.is_voided, t.is_active, t.is_comp, t.sold_at, t.voided_at,
       ci.cart_id, ci.showing_location_id, ci.tariff_id, sl.showing_id, sl.location_id, s.event_id, s.starts_at,
       CAST(CASE WHEN lt.showing_location_id IS NOT NULL THEN lt.price
                 WHEN ls.showing_location_id IS NULL THEN sl.flat_price END AS DECIMAL(18,2)) AS list_price,
       NOT coalesce(t.is_voided, false) AS admitted,
       NOT coalesce(t.is_voided, false) AND NOT coalesce(t.is_comp, false) AS paid
FROM (SELECT DISTINCT ticket_id, item_id FROM ticket_items) ti
JOIN tickets t ON t.ticket_id = ti.ticket_id
JOIN cart_items ci ON ci.item_id = ti.item_id
JOIN showing_locations sl ON sl.showing_location_id = ci.showing_location_id
JOIN showings s ON s.showing_id = sl.showing_id
LEFT JOIN (SELECT * FROM tariff_prices
           QUALIFY row_number() OVER (PARTITION BY showing_location_id, tariff_id ORDER BY tariff_price_id DESC) = 1) lt
  ON lt.showing_location_id = ci.showing_location_id AND lt.tariff_id = ci.tariff_id
LEFT JOIN (SELECT DISTINCT showing_location_id FROM tariff_prices) ls
  ON ls.showing_location_id = ci.showing_location_id
