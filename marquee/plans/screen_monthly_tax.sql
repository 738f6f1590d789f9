-- needs: priced_lines
SELECT replace(sc.screen_code, '_', '') AS screen_code, CAST(date_trunc('month', p.starts_at) AS DATE) AS month_start,
       count(*) AS paid, CAST(sum(p.list_price) AS DECIMAL(18,2)) AS gross,
       CAST(sum(round(CAST(p.list_price / 1.10 AS DECIMAL(18,3)) * 0.1, 3)) AS DECIMAL(18,3)) AS tax
FROM priced_lines p JOIN screens sc ON sc.location_id = p.location_id
WHERE p.paid AND p.list_price IS NOT NULL
GROUP BY 1, 2
