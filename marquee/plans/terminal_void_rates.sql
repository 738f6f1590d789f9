SELECT upper(regexp_replace(terminal, '^\s+|\s+$', '', 'g')) AS terminal, count(*) AS tickets,
       count(*) FILTER (WHERE is_voided) AS voided, count(*) FILTER (WHERE is_comp) AS comps,
       CAST(count(*) FILTER (WHERE is_voided) AS DOUBLE) / count(*) AS void_rate
FROM tickets GROUP BY 1
