-- needs: matched_lines
SELECT CAST(starts_at AS DATE) AS report_date, count(*) AS admissions, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM matched_lines
WHERE CAST(starts_at AS DATE) <= DATE '2024-12-30'
GROUP BY 1
