SELECT ci.showing_location_id, count(*) AS lines, count(li.item_id) AS paid_lines,
       1.0 - CAST(count(li.item_id) AS DOUBLE) / count(*) AS abandoned_share
FROM cart_items ci LEFT JOIN (SELECT DISTINCT item_id FROM ticket_items) li ON li.item_id = ci.item_id
GROUP BY 1
