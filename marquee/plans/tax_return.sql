-- needs: screen_calendar, showing_offers, movement_counts, showing_numbers
SELECT c.fiscal_period, c.screen_code, c.report_date, o.starts_at, o.film_code,
       CASE WHEN m.movement = 'REFUND' THEN 'DEVO' ELSE 'BASE' END AS line_kind,
       o.distributor_code,
       coalesce(CAST(m.first_ticket AS VARCHAR), '') AS first_ticket,
       CAST(1 AS INTEGER) AS series,
       CAST(CASE WHEN o.price IS NULL OR m.movement = 'COMP' THEN 0 ELSE CAST(o.price / 1.10 AS DECIMAL(18,3)) END AS DECIMAL(18,3)) AS base_price,
       CAST(CASE WHEN o.price IS NULL THEN 0 ELSE round(CAST(o.price / 1.10 AS DECIMAL(18,3)) * 0.1, 3) END AS DECIMAL(18,3)) AS unit_tax,
       CAST(coalesce(m.quantity, 0) AS BIGINT) AS quantity,
       CAST(CASE WHEN o.price IS NULL THEN 0 ELSE round(CAST(o.price / 1.10 AS DECIMAL(18,3)) * 0.1 * coalesce(m.quantity, 0), 3) END AS DECIMAL(18,3)) AS total_tax,
       CAST(0 AS BIGINT) AS showing_location_id, CAST(0 AS BIGINT) AS showing_id, CAST(0 AS BIGINT) AS event_id,
       CAST(0 AS BIGINT) AS tariff_price_id, CAST(0 AS BIGINT) AS location_id, CAST(0 AS BIGINT) AS tariff_id,
       CAST(coalesce(o.price, 0) AS DECIMAL(18,3)) AS sale_price,
       CASE WHEN m.movement = 'COMP' THEN 'CORTESIA' WHEN m.movement = 'REFUND' THEN 'DEVOLUCION' ELSE 'NORMAL' END AS ticket_type,
       CAST(CASE WHEN o.price IS NOT NULL AND (m.movement = 'COMP' OR o.tariff_letter IS NOT NULL) THEN n.showing_number END AS INTEGER) AS showing_number,
       CASE WHEN o.price IS NULL THEN NULL WHEN m.movement = 'COMP' THEN 'Z' ELSE o.tariff_letter END AS tariff_letter
FROM screen_calendar c
LEFT JOIN showing_offers o ON o.screen_code = c.screen_code AND CAST(o.starts_at AS DATE) = c.report_date
LEFT JOIN movement_counts m ON m.distributor_code = o.distributor_code AND m.film_code = o.film_code
     AND m.screen_code = o.screen_code AND m.starts_at = o.starts_at AND m.price = o.price
LEFT JOIN showing_numbers n ON n.starts_at = o.starts_at
