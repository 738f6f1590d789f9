SELECT 'distributors' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributors)) AS duplicate_rows,
       count(*) FILTER (WHERE distributor_id IS NULL) AS null_key_rows FROM distributors
UNION ALL
SELECT 'tariffs' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tariffs)) AS duplicate_rows,
       count(*) FILTER (WHERE tariff_id IS NULL) AS null_key_rows FROM tariffs
UNION ALL
SELECT 'films' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM films)) AS duplicate_rows,
       count(*) FILTER (WHERE film_id IS NULL) AS null_key_rows FROM films
UNION ALL
SELECT 'venues' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM venues)) AS duplicate_rows,
       count(*) FILTER (WHERE venue_id IS NULL) AS null_key_rows FROM venues
UNION ALL
SELECT 'locations' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM locations)) AS duplicate_rows,
       count(*) FILTER (WHERE location_id IS NULL) AS null_key_rows FROM locations
UNION ALL
SELECT 'screens' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM screens)) AS duplicate_rows,
       count(*) FILTER (WHERE screen_id IS NULL) AS null_key_rows FROM screens
UNION ALL
SELECT 'showings' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM showings)) AS duplicate_rows,
       count(*) FILTER (WHERE showing_id IS NULL) AS null_key_rows FROM showings
UNION ALL
SELECT 'showing_locations' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM showing_locations)) AS duplicate_rows,
       count(*) FILTER (WHERE showing_location_id IS NULL) AS null_key_rows FROM showing_locations
UNION ALL
SELECT 'tariff_prices' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tariff_prices)) AS duplicate_rows,
       count(*) FILTER (WHERE tariff_price_id IS NULL) AS null_key_rows FROM tariff_prices
UNION ALL
SELECT 'cart_items' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cart_items)) AS duplicate_rows,
       count(*) FILTER (WHERE item_id IS NULL) AS null_key_rows FROM cart_items
UNION ALL
SELECT 'tickets' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets)) AS duplicate_rows,
       count(*) FILTER (WHERE ticket_id IS NULL) AS null_key_rows FROM tickets
UNION ALL
SELECT 'ticket_items' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_items)) AS duplicate_rows,
       count(*) FILTER (WHERE ticket_id IS NULL) AS null_key_rows FROM ticket_items
