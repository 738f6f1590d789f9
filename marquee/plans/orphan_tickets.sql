SELECT t.ticket_id, t.sold_at, t.is_voided,
       CASE WHEN t.ticket_id IN (SELECT ticket_id FROM ticket_items) THEN 'missing_line' ELSE 'no_link' END AS reason
FROM tickets t
WHERE t.ticket_id NOT IN (SELECT ti.ticket_id FROM ticket_items ti JOIN cart_items ci ON ci.item_id = ti.item_id)
