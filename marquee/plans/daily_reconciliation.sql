-- needs: source_daily_totals, return_daily_totals
SELECT coalesce(s.report_date, r.report_date) AS report_date,
       s.admissions AS source_admissions, s.revenue AS source_revenue,
       r.admissions AS return_admissions, r.revenue AS return_revenue,
       CAST(coalesce(r.admissions, 0) - coalesce(s.admissions, 0) AS BIGINT) AS admissions_diff,
       CAST(coalesce(r.revenue, 0) - coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue_diff
FROM source_daily_totals s
FULL JOIN (SELECT * FROM return_daily_totals WHERE report_date <= DATE '2024-12-30') r ON r.report_date = s.report_date
