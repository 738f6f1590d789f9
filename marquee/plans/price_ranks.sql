-- needs: captured_return
SELECT price, CAST(row_number() OVER (ORDER BY price DESC) AS INTEGER) AS price_rank
FROM (SELECT DISTINCT sale_price AS price FROM captured_return WHERE ticket_type <> 'CORTESIA')
