-- needs: legacy_showing_offers
WITH days AS (
  SELECT DISTINCT l.venue_id, replace(s.screen_code, '_', '') AS screen_code, CAST(day AS DATE) AS report_date
  FROM screens s LEFT JOIN locations l ON l.location_id = s.location_id,
       generate_series(DATE '2024-11-01', DATE '2024-12-31', INTERVAL 1 DAY) g(day)),
paired AS (
  SELECT DISTINCT d.screen_code, d.report_date, o.showing_location_id, o.tariff_price_id, o.tariff_id, o.starts_at, o.price
  FROM legacy_showing_offers o
  JOIN locations l ON l.location_id = o.location_id
  JOIN days d ON d.venue_id = l.venue_id AND d.report_date = CAST(o.starts_at AS DATE))
SELECT * FROM paired
UNION ALL
SELECT DISTINCT d.screen_code, d.report_date, NULL, NULL, NULL, NULL, NULL
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM paired p
                  WHERE p.screen_code IS NOT DISTINCT FROM d.screen_code AND p.report_date = d.report_date)
