-- needs: captured_return
SELECT report_date, CAST(sum(quantity) AS BIGINT) AS admissions,
       CAST(sum(sale_price * quantity) AS DECIMAL(18,2)) AS revenue
FROM captured_return WHERE ticket_type <> 'DEVOLUCION'
GROUP BY report_date HAVING sum(quantity) > 0
