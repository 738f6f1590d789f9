-- needs: captured_return, price_ranks
SELECT g.report_date,
       CAST(sum(CASE WHEN g.price_rank = 1 THEN s.rev ELSE 0 END) AS DECIMAL(18,3)) AS revenue_1,
       CAST(sum(CASE WHEN g.price_rank = 1 THEN s.qty ELSE 0 END) AS BIGINT) AS quantity_1,
       CAST(sum(CASE WHEN g.price_rank = 2 THEN s.rev ELSE 0 END) AS DECIMAL(18,3)) AS revenue_2,
       CAST(sum(CASE WHEN g.price_rank = 2 THEN s.qty ELSE 0 END) AS BIGINT) AS quantity_2,
       CAST(sum(CASE WHEN g.price_rank = 3 THEN s.rev ELSE 0 END) AS DECIMAL(18,3)) AS revenue_3,
       CAST(sum(CASE WHEN g.price_rank = 3 THEN s.qty ELSE 0 END) AS BIGINT) AS quantity_3,
       CAST(sum(CASE WHEN g.price_rank = 4 THEN s.rev ELSE 0 END) AS DECIMAL(18,3)) AS revenue_4,
       CAST(sum(CASE WHEN g.price_rank = 4 THEN s.qty ELSE 0 END) AS BIGINT) AS quantity_4,
       CAST(sum(CASE WHEN g.price_rank = 5 THEN s.rev ELSE 0 END) AS DECIMAL(18,3)) AS revenue_5,
       CAST(sum(CASE WHEN g.price_rank = 5 THEN s.qty ELSE 0 END) AS BIGINT) AS quantity_5,
       CAST(sum(s.qty) AS BIGINT) AS total_quantity,
       CAST(sum(s.rev) AS DECIMAL(18,3)) AS total_revenue,
       CAST(0 AS DECIMAL(18,3)) AS author_royalty,
       CAST(0 AS DECIMAL(18,3)) AS performer_royalty
FROM (SELECT d.report_date, r.price, r.price_rank
      FROM (SELECT DISTINCT report_date FROM captured_return) d CROSS JOIN price_ranks r) g
LEFT JOIN (
  SELECT report_date, sale_price,
         sum(sale_price * CASE WHEN ticket_type = 'DEVOLUCION' THEN -quantity ELSE quantity END) AS rev,
         sum(CASE WHEN ticket_type = 'DEVOLUCION' THEN -quantity ELSE quantity END) AS qty
  FROM captured_return WHERE ticket_type <> 'CORTESIA'
  GROUP BY ALL) s
  ON s.report_date = g.report_date AND s.sale_price = g.price
GROUP BY g.report_date
