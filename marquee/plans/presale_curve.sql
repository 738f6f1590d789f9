-- needs: priced_lines
SELECT CAST(floor((epoch_us(starts_at) - epoch_us(sold_at)) / 86400000000.0) AS INTEGER) AS days_ahead,
       count(*) AS tickets, count(*) FILTER (WHERE is_voided) AS voided
FROM priced_lines
WHERE sold_at IS NOT NULL AND starts_at IS NOT NULL
GROUP BY 1
