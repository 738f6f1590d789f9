-- needs: priced_lines
WITH amounts AS (
  SELECT upper(regexp_replace(t.terminal, '^\s+|\s+$', '', 'g')) AS terminal, t.is_voided, t.sold_at, t.voided_at,
         coalesce((SELECT sum(p.list_price) FROM priced_lines p WHERE p.ticket_id = t.ticket_id), 0) AS amount
  FROM tickets t WHERE NOT coalesce(t.is_comp, false)),
moves AS (
  SELECT terminal, CAST(sold_at AS DATE) AS cash_date, 1 AS sale, 0 AS refund, amount FROM amounts
  UNION ALL
  SELECT terminal, CAST(coalesce(voided_at, sold_at) AS DATE), 0, 1, amount FROM amounts WHERE is_voided)
SELECT terminal, cash_date, CAST(sum(sale) AS BIGINT) AS sold, CAST(sum(sale * amount) AS DECIMAL(18,2)) AS takings,
       CAST(sum(refund) AS BIGINT) AS refunded, CAST(sum(refund * amount) AS DECIMAL(18,2)) AS refunds,
       CAST(sum((sale - refund) * amount) AS DECIMAL(18,2)) AS net
FROM moves GROUP BY 1, 2
