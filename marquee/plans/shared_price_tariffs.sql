SELECT showing_location_id, price, count(DISTINCT tariff_id) AS tariffs, min(tariff_id) AS lowest_tariff_id
FROM tariff_prices WHERE price IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT tariff_id) >= 2
