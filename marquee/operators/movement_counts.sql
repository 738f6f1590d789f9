-- needs: ticket_movements
SELECT distributor_code, film_code, screen_code, starts_at, price, movement,
       count(*) AS quantity, min(ticket_id) AS first_ticket
FROM ticket_movements
GROUP BY ALL
