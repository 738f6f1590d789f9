SELECT 'films.distributor_id' AS reference, count(distributor_id) AS checked_rows,
       count(*) FILTER (WHERE distributor_id IS NOT NULL AND distributor_id NOT IN (SELECT distributor_id FROM distributors WHERE distributor_id IS NOT NULL)) AS dangling_rows FROM films
UNION ALL
SELECT 'locations.venue_id' AS reference, count(venue_id) AS checked_rows,
       count(*) FILTER (WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM venues WHERE venue_id IS NOT NULL)) AS dangling_rows FROM locations
UNION ALL
SELECT 'screens.location_id' AS reference, count(location_id) AS checked_rows,
       count(*) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)) AS dangling_rows FROM screens
UNION ALL
SELECT 'showings.event_id' AS reference, count(event_id) AS checked_rows,
       count(*) FILTER (WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM films WHERE event_id IS NOT NULL)) AS dangling_rows FROM showings
UNION ALL
SELECT 'showing_locations.showing_id' AS reference, count(showing_id) AS checked_rows,
       count(*) FILTER (WHERE showing_id IS NOT NULL AND showing_id NOT IN (SELECT showing_id FROM showings WHERE showing_id IS NOT NULL)) AS dangling_rows FROM showing_locations
UNION ALL
SELECT 'showing_locations.location_id' AS reference, count(location_id) AS checked_rows,
       count(*) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)) AS dangling_rows FROM showing_locations
UNION ALL
SELECT 'tariff_prices.showing_location_id' AS reference, count(showing_location_id) AS checked_rows,
       count(*) FILTER (WHERE showing_location_id IS NOT NULL AND showing_location_id NOT IN (SELECT showing_location_id FROM showing_locations WHERE showing_location_id IS NOT NULL)) AS dangling_rows FROM tariff_prices
UNION ALL
SELECT 'tariff_prices.tariff_id' AS reference, count(tariff_id) AS checked_rows,
       count(*) FILTER (WHERE tariff_id IS NOT NULL AND tariff_id NOT IN (SELECT tariff_id FROM tariffs WHERE tariff_id IS NOT NULL)) AS dangling_rows FROM tariff_prices
UNION ALL
SELECT 'cart_items.showing_location_id' AS reference, count(showing_location_id) AS checked_rows,
       count(*) FILTER (WHERE showing_location_id IS NOT NULL AND showing_location_id NOT IN (SELECT showing_location_id FROM showing_locations WHERE showing_location_id IS NOT NULL)) AS dangling_rows FROM cart_items
UNION ALL
SELECT 'cart_items.tariff_id' AS reference, count(tariff_id) AS checked_rows,
       count(*) FILTER (WHERE tariff_id IS NOT NULL AND tariff_id NOT IN (SELECT tariff_id FROM tariffs WHERE tariff_id IS NOT NULL)) AS dangling_rows FROM cart_items
UNION ALL
SELECT 'ticket_items.ticket_id' AS reference, count(ticket_id) AS checked_rows,
       count(*) FILTER (WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM tickets WHERE ticket_id IS NOT NULL)) AS dangling_rows FROM ticket_items
UNION ALL
SELECT 'ticket_items.item_id' AS reference, count(item_id) AS checked_rows,
       count(*) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM cart_items WHERE item_id IS NOT NULL)) AS dangling_rows FROM ticket_items
