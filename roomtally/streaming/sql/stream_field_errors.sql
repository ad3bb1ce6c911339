WITH bad AS (
    SELECT message_id, j, unnest(coalesce(string_split(bad_fields, ','), [NULL])) AS field
    FROM ${checked_messages}
    WHERE bad_fields IS DISTINCT FROM ''
)
SELECT message_id, field, CASE
    WHEN field IS NULL THEN 'not_an_object'
    WHEN NOT list_contains(json_keys(j), field) THEN 'missing'
    WHEN field IN ('room_type', 'payment_method') THEN 'not_allowed'
    WHEN field = 'total_price_usd' AND json_type(j, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'out_of_range'
    ELSE 'wrong_type'
END AS reason
FROM bad
