SELECT booking_id, risk, reasons, price, payment_method, user_booking_count,
       received_at + INTERVAL 86400 SECONDS AS expires_at
FROM ${scored_events}
WHERE expires_at > (SELECT max(received_at) FROM booking_events)
