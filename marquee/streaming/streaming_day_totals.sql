-- needs: priced_lines
SELECT CAST(starts_at AS DATE) AS report_date, count(*) FILTER (WHERE admitted) AS admitted,
       count(*) FILTER (WHERE paid) AS paid,
       CAST(coalesce(sum(list_price) FILTER (WHERE paid), 0) AS DECIMAL(18,2)) AS gross
FROM priced_lines GROUP BY 1
