SELECT replace(s.screen_code, '_', '') AS screen_code,
       count(DISTINCT s.location_id) AS locations,
       count(DISTINCT s.screen_code) AS stored_codes,
       count(DISTINCT l.venue_id) AS venues
FROM screens s LEFT JOIN locations l ON l.location_id = s.location_id
WHERE s.screen_code IS NOT NULL
GROUP BY 1
