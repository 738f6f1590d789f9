-- needs: legacy_movements
SELECT showing_id, event_id, tariff_price_id, tariff_id, kind,
       coalesce(CAST(max(ticket_id) FILTER (WHERE showing_location_id IN (SELECT showing_location_id FROM tariff_prices))
                     AS VARCHAR), '') AS last_ticket
FROM legacy_movements GROUP BY 1, 2, 3, 4, 5
