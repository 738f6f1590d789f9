WITH r AS (
  SELECT sl.showing_location_id,
         CASE WHEN s.showing_id IS NULL THEN 'no_showing'
              WHEN sl.location_id NOT IN (SELECT location_id FROM screens) THEN 'no_screen'
              WHEN s.event_id NOT IN (SELECT event_id FROM films) THEN 'no_film'
              WHEN s.event_id NOT IN (SELECT f.event_id FROM films f JOIN distributors d ON d.distributor_id = f.distributor_id)
                THEN 'no_distributor' END AS reason
  FROM showing_locations sl LEFT JOIN showings s ON s.showing_id = sl.showing_id)
SELECT r.showing_location_id, r.reason,
       (SELECT count(DISTINCT ti.ticket_id) FROM cart_items ci JOIN ticket_items ti ON ti.item_id = ci.item_id
        WHERE ci.showing_location_id = r.showing_location_id) AS tickets
FROM r WHERE r.reason IS NOT NULL
