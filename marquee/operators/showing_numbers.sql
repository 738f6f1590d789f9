-- needs: showing_offers
SELECT starts_at, CAST(starts_at AS DATE) AS report_date,
       CAST(dense_rank() OVER (PARTITION BY CAST(starts_at AS DATE) ORDER BY starts_at) AS INTEGER) AS showing_number
FROM (SELECT DISTINCT starts_at FROM showing_offers)
