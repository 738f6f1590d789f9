SELECT replace(sc.screen_code, '_', '') AS screen_code, CAST(s.starts_at AS DATE) AS report_date,
       count(DISTINCT s.showing_id) AS showings, count(DISTINCT s.event_id) AS events,
       min(s.starts_at) AS first_start, max(s.starts_at) AS last_start
FROM showings s
JOIN showing_locations sl ON sl.showing_id = s.showing_id
JOIN screens sc ON sc.location_id = sl.location_id
WHERE s.starts_at IS NOT NULL
GROUP BY 1, 2
