SELECT tp.showing_location_id, count(*) AS tariff_rows,
       count(*) FILTER (WHERE t.is_default) AS defaults, max(tp.price) AS top_price
FROM tariff_prices tp LEFT JOIN tariffs t ON t.tariff_id = tp.tariff_id
GROUP BY 1 HAVING count(*) FILTER (WHERE t.is_default) <> 1
