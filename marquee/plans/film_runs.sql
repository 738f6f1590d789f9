-- needs: priced_lines, film_of_event
WITH sched AS (
  SELECT f.film_code, min(CAST(s.starts_at AS DATE)) AS first_day, max(CAST(s.starts_at AS DATE)) AS last_day,
         count(DISTINCT s.showing_id) AS showings, count(DISTINCT replace(sc.screen_code, '_', '')) AS screens,
         count(DISTINCT l.venue_id) AS venues
  FROM showings s JOIN film_of_event f ON f.event_id = s.event_id
  JOIN showing_locations sl ON sl.showing_id = s.showing_id
  LEFT JOIN screens sc ON sc.location_id = sl.location_id
  LEFT JOIN locations l ON l.location_id = sl.location_id
  WHERE s.starts_at IS NOT NULL
  GROUP BY 1),
sales AS (
  SELECT f.film_code, count(*) FILTER (WHERE p.paid) AS paid, sum(p.list_price) FILTER (WHERE p.paid) AS gross
  FROM priced_lines p JOIN film_of_event f ON f.event_id = p.event_id
  WHERE p.starts_at IS NOT NULL
  GROUP BY 1)
SELECT s.film_code, s.first_day, s.last_day, s.showings, s.screens, s.venues,
       CAST(coalesce(x.paid, 0) AS BIGINT) AS paid, CAST(coalesce(x.gross, 0) AS DECIMAL(18,2)) AS gross
FROM sched s LEFT JOIN sales x ON x.film_code IS NOT DISTINCT FROM s.film_code
