-- needs: tax_return
SELECT distributor_code, count(*) AS return_lines,
       CAST(coalesce(sum(quantity) FILTER (WHERE ticket_type = 'NORMAL'), 0) AS BIGINT) AS sold,
       CAST(coalesce(sum(quantity) FILTER (WHERE ticket_type = 'DEVOLUCION'), 0) AS BIGINT) AS refunded,
       CAST(coalesce(sum(quantity) FILTER (WHERE ticket_type = 'CORTESIA'), 0) AS BIGINT) AS comps,
       CAST(coalesce(sum(sale_price * quantity) FILTER (WHERE ticket_type = 'NORMAL'), 0)
          - coalesce(sum(sale_price * quantity) FILTER (WHERE ticket_type = 'DEVOLUCION'), 0) AS DECIMAL(18,3)) AS gross,
       CAST(sum(CASE WHEN ticket_type = 'DEVOLUCION' THEN -total_tax ELSE total_tax END) AS DECIMAL(18,3)) AS total_tax
FROM tax_return WHERE starts_at IS NOT NULL
GROUP BY 1
