WITH handled (consumer, processed) AS (
    SELECT 'notification-service', count(*) FROM ${stream_notifications}
    UNION ALL SELECT 'fraud-detection-service', count(*) FROM ${scored_events}
    UNION ALL SELECT 'analytics-service', count(*) FROM ${stream_valid_events}
    UNION ALL SELECT 'warehouse-service', count(*) FROM ${warehouse_bookings}
),
counts AS (
    SELECT *, (SELECT count(*) FROM booking_events) AS messages,
           (SELECT count(*) FROM ${stream_valid_events}) AS valid
    FROM handled
)
SELECT consumer, messages, messages - valid AS dead_letters, processed, valid - processed AS skipped
FROM counts
