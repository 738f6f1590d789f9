WITH latest AS (
  SELECT * FROM tariff_prices
  QUALIFY row_number() OVER (PARTITION BY showing_location_id, tariff_id ORDER BY tariff_price_id DESC) = 1)
SELECT CAST(s.starts_at AS DATE) AS report_date,
       CASE WHEN sl.showing_location_id NOT IN (SELECT showing_location_id FROM tariff_prices) THEN 'flat'
            WHEN ci.tariff_id IS NULL THEN 'null_tariff'
            WHEN lt.tariff_price_id IS NULL THEN 'unlisted'
            WHEN lt.price IS NULL THEN 'null_price'
            WHEN lt.price <= 0 THEN 'zero_price'
            ELSE 'priced' END AS price_class,
       count(*) AS tickets
FROM (SELECT DISTINCT ticket_id, item_id FROM ticket_items) ti
JOIN tickets t ON t.ticket_id = ti.ticket_id
JOIN cart_items ci ON ci.item_id = ti.item_id
JOIN showing_locations sl ON sl.showing_location_id = ci.showing_location_id
JOIN showings s ON s.showing_id = sl.showing_id
LEFT JOIN latest lt ON lt.showing_location_id = ci.showing_location_id AND lt.tariff_id = ci.tariff_id
GROUP BY 1, 2
