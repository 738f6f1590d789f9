SELECT ticket_id,
       CASE WHEN NOT coalesce(NOT (is_voided AND is_comp), false) THEN 'DROPPED'
            WHEN is_voided = false AND is_comp = true THEN 'COMP'
            WHEN is_voided = true THEN 'REFUNDED'
            ELSE 'SALE' END AS current_class,
       CASE WHEN is_voided = true AND is_active = false THEN 'DEVO'
            WHEN is_comp = true AND is_active = true THEN 'CORT'
            ELSE 'BASE' END AS legacy_class
FROM tickets
