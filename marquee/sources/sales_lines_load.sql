-- needs: priced_lines
SELECT p.ticket_id, p.item_id, p.showing_location_id, p.tariff_id, p.showing_id, p.location_id, p.event_id, p.starts_at,
       CAST(date_trunc('month', p.starts_at) AS DATE) AS show_month, l.venue_id, p.list_price,
       p.sold_at, p.voided_at, p.is_voided, p.is_active, p.is_comp
FROM priced_lines p LEFT JOIN locations l ON l.location_id = p.location_id
