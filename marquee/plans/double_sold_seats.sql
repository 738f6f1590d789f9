SELECT ci.showing_location_id, upper(regexp_replace(ci.seat, '^\s+|\s+$', '', 'g')) AS seat,
       count(DISTINCT ti.ticket_id) AS tickets, min(ti.ticket_id) AS first_ticket, max(ti.ticket_id) AS last_ticket
FROM (SELECT DISTINCT ticket_id, item_id FROM ticket_items) ti
JOIN tickets t ON t.ticket_id = ti.ticket_id
JOIN cart_items ci ON ci.item_id = ti.item_id
WHERE NOT coalesce(t.is_voided, false)
  AND ci.seat IS NOT NULL AND regexp_replace(ci.seat, '^\s+|\s+$', '', 'g') <> ''
GROUP BY 1, 2
HAVING count(DISTINCT ti.ticket_id) >= 2
