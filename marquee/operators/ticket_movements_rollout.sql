-- needs: matched_lines, general_price
SELECT m.ticket_id, m.movement, m.distributor_code, m.film_code, m.screen_code, m.starts_at,
       CAST(CASE WHEN m.movement = 'COMP' AND g.general_price IS NOT NULL THEN g.general_price ELSE m.price END AS DECIMAL(18,2)) AS price
FROM (
  SELECT *, unnest(CASE WHEN is_voided = false AND is_comp = true THEN ['COMP']
                        WHEN is_voided THEN ['SALE', 'REFUND'] ELSE ['SALE'] END) AS movement
  FROM matched_lines l
  WHERE coalesce(NOT (is_voided AND is_comp), false)
     OR coalesce((SELECT max_by(c.rule_set, (c.valid_from, c.change_id)) FROM rule_changes c
                  WHERE c.venue_id = l.venue_id AND c.valid_from <= CAST(l.starts_at AS DATE)), 'PRERELEASE') <> 'CURRENT'
) m
LEFT JOIN general_price g USING (distributor_code, film_code, screen_code, starts_at)
