-- needs: showing_offers
SELECT price, b AS base_price, CAST(round(b * 0.1, 3) AS DECIMAL(18,3)) AS unit_tax,
       CAST(round(b * 0.1 * 100, 3) AS DECIMAL(18,3)) AS tax_per_100
FROM (SELECT price, CAST(price / 1.10 AS DECIMAL(18,3)) AS b FROM (SELECT DISTINCT price FROM showing_offers))
