-- needs: tax_return
SELECT fiscal_period, screen_code, report_date, starts_at, film_code, line_kind, distributor_code, first_ticket, series,
       CAST(round(base_price, 0) AS DECIMAL(18,0)) AS base_price, CAST(round(unit_tax, 0) AS DECIMAL(18,0)) AS unit_tax,
       quantity, CAST(round(total_tax, 0) AS DECIMAL(18,0)) AS total_tax,
       showing_location_id, showing_id, event_id, tariff_price_id, location_id, tariff_id,
       CAST(round(sale_price, 0) AS DECIMAL(18,0)) AS sale_price, ticket_type, showing_number, tariff_letter
FROM tax_return
