-- needs: priced_lines
SELECT l.venue_id, CAST(p.starts_at AS DATE) AS report_date,
       count(*) FILTER (WHERE p.admitted) AS admitted,
       count(*) FILTER (WHERE p.paid) AS paid,
       count(*) FILTER (WHERE p.admitted AND p.is_comp) AS comps,
       CAST(coalesce(sum(p.list_price) FILTER (WHERE p.paid), 0) AS DECIMAL(18,2)) AS gross
FROM priced_lines p JOIN locations l ON l.location_id = p.location_id
GROUP BY 1, 2
