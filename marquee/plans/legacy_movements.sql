WITH lines AS (
  SELECT ti.ticket_id, ci.showing_location_id, s.showing_id, s.event_id, sl.location_id, ci.tariff_id AS line_tariff,
         t.is_voided, t.is_active, t.is_comp,
         sl.showing_location_id IN (SELECT showing_location_id FROM tariff_prices) AS has_tariffs
  FROM ticket_items ti
  JOIN tickets t ON t.ticket_id = ti.ticket_id
  JOIN cart_items ci ON ci.item_id = ti.item_id
  JOIN showing_locations sl ON sl.showing_location_id = ci.showing_location_id
  JOIN showings s ON s.showing_id = sl.showing_id
  JOIN films f ON f.event_id = s.event_id
  JOIN locations l ON l.location_id = sl.location_id
  JOIN venues v ON v.venue_id = l.venue_id
  JOIN screens sc ON sc.location_id = sl.location_id
  WHERE CAST(s.starts_at AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'),
tariffed AS (
  SELECT x.*, tp.tariff_price_id AS tp_id, tp.tariff_id AS tp_tariff
  FROM lines x JOIN tariff_prices tp ON tp.showing_location_id = x.showing_location_id AND tp.tariff_id = x.line_tariff
  JOIN tariffs ta ON ta.tariff_id = tp.tariff_id
  WHERE x.is_comp = false)
SELECT ticket_id, showing_location_id, showing_id, event_id, location_id, tp_id AS tariff_price_id, tp_tariff AS tariff_id,
       CASE WHEN is_voided = true AND is_active = false THEN 'DEVO' ELSE 'BASE' END AS kind FROM tariffed
UNION
SELECT ticket_id, showing_location_id, showing_id, event_id, location_id, tp_id, tp_tariff, 'BASE'
FROM tariffed WHERE is_voided = true AND is_active = false
UNION
SELECT ticket_id, showing_location_id, showing_id, event_id, location_id, 0, 0, 'CORT'
FROM lines WHERE is_comp = true AND is_active = true
UNION
SELECT ticket_id, showing_location_id, showing_id, event_id, location_id, 0, 0,
       CASE WHEN is_voided = true AND is_active = false THEN 'DEVO' ELSE 'BASE' END
FROM lines WHERE is_comp = false AND NOT has_tariffs
UNION
SELECT ticket_id, showing_location_id, showing_id, event_id, location_id, 0, 0, 'BASE'
FROM lines WHERE is_comp = false AND NOT has_tariffs AND is_voided = true AND is_active = false
