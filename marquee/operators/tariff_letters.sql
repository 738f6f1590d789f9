SELECT tariff_id, description,
       CASE WHEN upper(substr(description, 1, 3)) IN ('MAY', 'GEN') THEN 'R'
            WHEN upper(substr(description, 1, 3)) = 'MEN' THEN 'S'
            WHEN upper(substr(description, 1, 3)) = 'JUB' THEN 'Q' END AS tariff_letter
FROM tariffs
