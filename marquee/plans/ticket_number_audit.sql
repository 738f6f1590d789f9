WITH numbers AS (
  SELECT p.printer_id, p.print_number, count(DISTINCT p.ticket_id) AS tickets, min(t.sold_at) AS sold_from, max(t.sold_at) AS sold_to
  FROM ticket_prints p LEFT JOIN tickets t ON t.ticket_id = p.ticket_id
  GROUP BY 1, 2
), pairs AS (
  SELECT *, lag(print_number) OVER w AS before, lag(sold_from) OVER w AS before_from, lag(sold_to) OVER w AS before_to
  FROM numbers WINDOW w AS (PARTITION BY printer_id ORDER BY print_number)
)
SELECT printer_id, 'MISSING' AS finding, before + 1 AS first_number, print_number - 1 AS last_number,
       print_number - before - 1 AS numbers, CAST(0 AS BIGINT) AS tickets,
       least(before_from, sold_from) AS sold_from, greatest(before_to, sold_to) AS sold_to
FROM pairs WHERE print_number > before + 1
UNION ALL
SELECT printer_id, 'REUSED', print_number, print_number, CAST(1 AS BIGINT), tickets, sold_from, sold_to
FROM numbers WHERE tickets > 1
