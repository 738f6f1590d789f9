WITH lines AS (
  SELECT l.venue_id,
         coalesce(CASE WHEN upper(substr(ta.description, 1, 3)) IN ('MAY', 'GEN') THEN 'R'
                       WHEN upper(substr(ta.description, 1, 3)) = 'MEN' THEN 'S'
                       WHEN upper(substr(ta.description, 1, 3)) = 'JUB' THEN 'Q' END, 'other') AS letter
  FROM (SELECT DISTINCT ticket_id, item_id FROM ticket_items) ti
  JOIN tickets t ON t.ticket_id = ti.ticket_id
  JOIN cart_items ci ON ci.item_id = ti.item_id
  JOIN showing_locations sl ON sl.showing_location_id = ci.showing_location_id
  JOIN locations l ON l.location_id = sl.location_id
  LEFT JOIN tariffs ta ON ta.tariff_id = ci.tariff_id
  WHERE NOT coalesce(t.is_voided, false) AND NOT coalesce(t.is_comp, false))
SELECT venue_id, letter, count(*) AS paid,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY venue_id) AS share
FROM lines GROUP BY 1, 2
