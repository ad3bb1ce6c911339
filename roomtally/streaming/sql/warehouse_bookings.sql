-- The first valid event of each booking, with the UTC day of its time if that is readable.
SELECT *, CASE
    WHEN regexp_full_match(
        event_timestamp,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
    )
    THEN (TRY_CAST(
        event_timestamp || if(regexp_matches(event_timestamp, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ
    ) AT TIME ZONE 'UTC')::DATE
END AS stat_date
FROM ${stream_valid_events}
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY received_at, message_id) = 1
