-- needs: matched_lines
SELECT venue_id, CAST(starts_at AS DATE) AS report_date, count(*) AS admissions, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM matched_lines
GROUP BY 1, 2
