SELECT * FROM (
  SELECT ti.ticket_id, ti.item_id, s.starts_at, t.sold_at,
         CASE WHEN t.sold_at > s.starts_at THEN 'after_start'
              WHEN t.sold_at < s.starts_at - INTERVAL 60 DAY THEN 'early' END AS kind
  FROM (SELECT DISTINCT ticket_id, item_id FROM ticket_items) ti
  JOIN tickets t ON t.ticket_id = ti.ticket_id
  JOIN cart_items ci ON ci.item_id = ti.item_id
  JOIN showing_locations sl ON sl.showing_location_id = ci.showing_location_id
  JOIN showings s ON s.showing_id = sl.showing_id)
WHERE kind IS NOT NULL
