-- needs: priced_lines, film_of_event
-- Royalty = r3(gross / 1.31 × pct / 100) = r3(gross × pct / 131), computed on integers so the
-- half-way cases round exactly: gross × pct has four decimals, so it is n / 10000 and the
-- royalty in thousandths is n / 1310, rounded half away from zero.
SELECT event_id, report_date, gross,
       CAST(CAST(sign(na) * ((abs(na) + 655) // 1310) AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS author_royalty,
       CAST(CAST(sign(np) * ((abs(np) + 655) // 1310) AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS performer_royalty
FROM (SELECT *, CAST(gross * author_pct * 10000 AS HUGEINT) AS na, CAST(gross * performer_pct * 10000 AS HUGEINT) AS np
      FROM (SELECT p.event_id, CAST(p.starts_at AS DATE) AS report_date, CAST(sum(p.list_price) AS DECIMAL(18,2)) AS gross,
                   CAST(coalesce(any_value(f.author_pct), 0) AS DECIMAL(18,2)) AS author_pct,
                   CAST(coalesce(any_value(f.performer_pct), 0) AS DECIMAL(18,2)) AS performer_pct
            FROM priced_lines p JOIN film_of_event f ON f.event_id = p.event_id
            WHERE p.paid
            GROUP BY 1, 2))
