SELECT message_id, booking_id, user_id, price, user_booking_count, reasons, risk
FROM ${scored_events}
