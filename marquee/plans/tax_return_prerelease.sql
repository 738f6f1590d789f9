-- needs: tax_return
-- with: ticket_movements=ticket_movements_prerelease
SELECT * FROM tax_return
