SELECT ci.cart_id, count(*) AS lines, count(li.item_id) AS paid_lines,
       count(DISTINCT ci.showing_location_id) AS showing_locations,
       min(ci.added_at) AS first_added, max(ci.added_at) AS last_added,
       CAST(floor((epoch_us(max(ci.added_at)) - epoch_us(min(ci.added_at))) / 1000000.0) AS BIGINT) AS span_seconds
FROM cart_items ci LEFT JOIN (SELECT DISTINCT item_id FROM ticket_items) li ON li.item_id = ci.item_id
GROUP BY 1
