-- needs: price_ranks, daily_settlement
WITH p AS (
  SELECT coalesce(max(CASE WHEN price_rank = 1 THEN price END), 0) AS p1,
         coalesce(max(CASE WHEN price_rank = 2 THEN price END), 0) AS p2,
         coalesce(max(CASE WHEN price_rank = 3 THEN price END), 0) AS p3,
         coalesce(max(CASE WHEN price_rank = 5 THEN price END), 0) AS p4,
         coalesce(max(CASE WHEN price_rank = 6 THEN price END), 0) AS p5
  FROM price_ranks),
s AS (SELECT sum(revenue_1) AS s1, sum(revenue_2) AS s2, sum(revenue_3) AS s3, sum(revenue_4) AS s4, sum(revenue_5) AS s5
      FROM daily_settlement)
SELECT CAST(1 AS INTEGER) AS line_no, CAST(p1 AS DECIMAL(18,3)) AS col1, CAST(p2 AS DECIMAL(18,3)) AS col2,
       CAST(p3 AS DECIMAL(18,3)) AS col3, CAST(p4 AS DECIMAL(18,3)) AS col4, CAST(p5 AS DECIMAL(18,3)) AS col5 FROM p
UNION ALL
SELECT 2, CAST(p1 / 1.21 AS DECIMAL(18,3)), CAST(p2 / 1.21 AS DECIMAL(18,3)), CAST(p3 / 1.21 AS DECIMAL(18,3)),
       CAST(p4 / 1.21 AS DECIMAL(18,3)), CAST(p5 / 1.21 AS DECIMAL(18,3)) FROM p
UNION ALL
SELECT 3, CAST(s1 / 1.21 AS DECIMAL(18,3)), CAST(s2 / 1.21 AS DECIMAL(18,3)), CAST(s3 / 1.21 AS DECIMAL(18,3)),
       CAST(s4 / 1.21 AS DECIMAL(18,3)), CAST(s5 / 1.21 AS DECIMAL(18,3)) FROM s
