-- needs: tax_return
-- with: ticket_movements=ticket_movements_rollout
-- month: 2025-01-01, 2025-01-31
SELECT * FROM tax_return
