-- needs: tax_return
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       row_number() OVER (PARTITION BY date_trunc('month', report_date)
                          ORDER BY fiscal_period NULLS FIRST, screen_code NULLS FIRST, report_date NULLS FIRST,
                                   starts_at NULLS FIRST, film_code NULLS FIRST, distributor_code NULLS FIRST,
                                   base_price DESC NULLS LAST, tariff_letter DESC NULLS LAST, series DESC NULLS LAST,
                                   line_kind NULLS FIRST, ticket_type NULLS FIRST, sale_price DESC NULLS LAST) AS line_no,
       *
FROM tax_return
