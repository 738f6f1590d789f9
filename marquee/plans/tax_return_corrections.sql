-- needs: tax_return, movement_counts, showing_offers, general_price
WITH flat_lines AS (
  SELECT ti.ticket_id, t.is_voided, t.is_comp, d.distributor_code, f.film_code,
         replace(sc.screen_code, '_', '') AS screen_code, s.starts_at, sl.flat_price
  FROM (SELECT DISTINCT ticket_id, item_id FROM ticket_items) ti
  JOIN tickets t ON t.ticket_id = ti.ticket_id
  JOIN cart_items ci ON ci.item_id = ti.item_id
  JOIN showing_locations sl ON sl.showing_location_id = ci.showing_location_id
  JOIN showings s ON s.showing_id = sl.showing_id
  JOIN films f ON f.event_id = s.event_id
  JOIN distributors d ON d.distributor_id = f.distributor_id
  JOIN locations l ON l.location_id = sl.location_id
  JOIN screens sc ON sc.location_id = sl.location_id
  WHERE CAST(s.starts_at AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
    AND NOT (t.is_voided AND t.is_comp)
    AND NOT EXISTS (SELECT 1 FROM tariff_prices tp WHERE tp.showing_location_id = sl.showing_location_id)),
flat_moves AS (
  SELECT *, CASE WHEN is_voided = false AND is_comp THEN 'COMP' ELSE 'SALE' END AS movement FROM flat_lines
  UNION ALL SELECT *, 'REFUND' FROM flat_lines WHERE is_voided),
flat_groups AS (
  SELECT m.distributor_code, m.film_code, m.screen_code, m.starts_at, m.movement, count(*) AS quantity,
         CASE WHEN m.movement = 'COMP' THEN coalesce(g.general_price, m.flat_price) ELSE m.flat_price END AS price
  FROM flat_moves m
  LEFT JOIN general_price g ON g.distributor_code = m.distributor_code AND g.film_code = m.film_code
       AND g.screen_code = m.screen_code AND g.starts_at = m.starts_at
  GROUP BY ALL),
found AS (
  SELECT screen_code, starts_at, movement, price, quantity, 1 AS missing, 0 AS surplus FROM flat_groups WHERE price > 0
  UNION ALL
  SELECT c.screen_code, c.starts_at, c.movement, c.price, c.quantity, 0, o.n - 1
  FROM movement_counts c
  JOIN (SELECT distributor_code, film_code, screen_code, starts_at, price, count(*) AS n
        FROM showing_offers GROUP BY ALL HAVING count(*) > 1) o
    ON o.distributor_code = c.distributor_code AND o.film_code = c.film_code AND o.screen_code = c.screen_code
       AND o.starts_at = c.starts_at AND o.price = c.price),
taxed AS (
  SELECT screen_code, CAST(starts_at AS DATE) AS report_date, missing, surplus,
         CASE WHEN movement = 'REFUND' THEN -1 ELSE 1 END AS sign, quantity,
         round(CAST(price / 1.10 AS DECIMAL(18,3)) * 0.1 * quantity, 3) AS tax
  FROM found),
sums AS (
  SELECT screen_code, report_date,
         sum(sign * quantity * missing) AS missing_tickets, sum(sign * tax * missing) AS missing_tax,
         sum(sign * quantity * surplus) AS surplus_tickets, sum(sign * tax * surplus) AS surplus_tax
  FROM taxed GROUP BY 1, 2),
declared AS (
  SELECT screen_code, report_date, sum(CASE WHEN ticket_type = 'DEVOLUCION' THEN -total_tax ELSE total_tax END) AS tax
  FROM tax_return GROUP BY 1, 2)
SELECT s.screen_code, s.report_date,
       CAST(missing_tickets AS BIGINT) AS missing_tickets, CAST(missing_tax AS DECIMAL(18,3)) AS missing_tax,
       CAST(surplus_tickets AS BIGINT) AS surplus_tickets, CAST(surplus_tax AS DECIMAL(18,3)) AS surplus_tax,
       CAST(coalesce(d.tax, 0) AS DECIMAL(18,3)) AS declared_tax,
       CAST(coalesce(d.tax, 0) + missing_tax - surplus_tax AS DECIMAL(18,3)) AS tax_due
FROM sums s LEFT JOIN declared d ON d.screen_code = s.screen_code AND d.report_date = s.report_date
