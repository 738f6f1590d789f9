SELECT showing_location_id, tariff_id, max(tariff_price_id) AS tariff_price_id,
       arg_max_null(price, tariff_price_id) AS price, count(*) AS versions
FROM tariff_prices GROUP BY 1, 2
