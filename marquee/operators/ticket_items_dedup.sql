SELECT ticket_id, item_id, count(*) AS copies FROM ticket_items GROUP BY 1, 2
