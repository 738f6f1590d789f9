-- needs: priced_lines, film_of_event
SELECT film_code, admitted, comps, CAST(comps AS DOUBLE) / admitted AS comp_share
FROM (SELECT f.film_code, count(*) FILTER (WHERE p.admitted) AS admitted,
             count(*) FILTER (WHERE p.admitted AND p.is_comp) AS comps
      FROM priced_lines p JOIN film_of_event f ON f.event_id = p.event_id
      GROUP BY 1)
WHERE admitted > 0
