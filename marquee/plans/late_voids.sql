-- needs: priced_lines
SELECT CAST(starts_at AS DATE) AS report_date, count(*) AS late_voids,
       CAST(coalesce(sum(list_price), 0) AS DECIMAL(18,2)) AS late_void_value,
       CAST(max(floor((epoch_us(voided_at) - epoch_us(starts_at)) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM priced_lines
WHERE is_voided AND voided_at > starts_at
GROUP BY 1
