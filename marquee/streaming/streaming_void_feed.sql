SELECT CAST(voided_at AS DATE) AS void_date, count(*) AS voids, count(*) FILTER (WHERE is_comp) AS comps_voided,
       min(ticket_id) AS first_ticket, max(ticket_id) AS last_ticket
FROM tickets WHERE is_voided AND voided_at IS NOT NULL GROUP BY 1
