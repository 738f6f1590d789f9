-- needs: priced_lines
WITH shows AS (
  SELECT s.showing_id, CAST(isodow(s.starts_at) AS INTEGER) AS weekday, CAST(hour(s.starts_at) AS INTEGER) AS hour
  FROM showings s
  WHERE s.starts_at IS NOT NULL AND s.showing_id IN (SELECT showing_id FROM showing_locations)),
paid AS (SELECT showing_id, count(*) AS paid FROM priced_lines WHERE paid GROUP BY 1)
SELECT weekday, hour, count(DISTINCT s.showing_id) AS showings, CAST(coalesce(sum(p.paid), 0) AS BIGINT) AS paid,
       CAST(coalesce(sum(p.paid), 0) AS DOUBLE) / count(DISTINCT s.showing_id) AS avg_paid
FROM shows s LEFT JOIN paid p ON p.showing_id = s.showing_id
GROUP BY 1, 2
