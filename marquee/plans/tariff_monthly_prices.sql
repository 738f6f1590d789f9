SELECT x.tariff_id, x.month_start, t.description, x.price_rows, x.min_price, x.max_price, x.avg_price
FROM (SELECT tp.tariff_id, CAST(date_trunc('month', s.starts_at) AS DATE) AS month_start, count(*) AS price_rows,
             min(tp.price) AS min_price, max(tp.price) AS max_price, avg(CAST(tp.price AS DOUBLE)) AS avg_price
      FROM tariff_prices tp
      JOIN showing_locations sl ON sl.showing_location_id = tp.showing_location_id
      JOIN showings s ON s.showing_id = sl.showing_id
      WHERE tp.price IS NOT NULL AND s.starts_at IS NOT NULL
      GROUP BY 1, 2) x
LEFT JOIN tariffs t ON t.tariff_id = x.tariff_id
