SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, cause, count(*) AS messages,
       min(message_id) AS example_message_id
FROM (
    SELECT *, unnest(string_split(coalesce(bad_fields, 'payload'), ',')) AS cause
    FROM ${checked_messages}
    WHERE bad_fields IS DISTINCT FROM ''
)
GROUP BY ALL
