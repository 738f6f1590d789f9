SELECT CAST(CASE WHEN day(d) <= 7 THEN 1 WHEN day(d) <= 15 THEN 2 WHEN day(d) <= 22 THEN 3 ELSE 4 END AS INTEGER) AS fiscal_period,
       c.screen_code,
       CAST(d AS DATE) AS report_date
FROM (SELECT DISTINCT replace(screen_code, '_', '') AS screen_code FROM screens) c,
     generate_series(DATE '2024-11-01', DATE '2024-12-31', INTERVAL 1 DAY) AS g(d)
