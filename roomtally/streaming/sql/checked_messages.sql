-- Every message with its JSON object, if it is one, and the fields that break the event schema.
WITH parsed AS (SELECT *, TRY_CAST(payload AS JSON) AS j FROM booking_events)
SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN concat_ws(',',
    if(json_type(j, 'booking_id') = 'VARCHAR', NULL, 'booking_id'),
    if(json_type(j, 'check_in_date') = 'VARCHAR', NULL, 'check_in_date'),
    if(json_type(j, 'check_out_date') = 'VARCHAR', NULL, 'check_out_date'),
    if(json_type(j, 'country_of_user') = 'VARCHAR', NULL, 'country_of_user'),
    if(json_type(j, 'hotel_name') = 'VARCHAR', NULL, 'hotel_name'),
    if((j ->> 'payment_method') IN ('credit_card', 'paypal', 'debit_card'), NULL, 'payment_method'),
    if((j ->> 'room_type') IN ('Standard', 'Deluxe', 'Suite'), NULL, 'room_type'),
    if(json_type(j, 'timestamp') = 'VARCHAR', NULL, 'timestamp'),
    if(json_type(j, 'total_price_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       AND TRY_CAST(j ->> 'total_price_usd' AS DOUBLE) >= 0, NULL, 'total_price_usd'),
    if(json_type(j, 'user_id') = 'VARCHAR', NULL, 'user_id')
) END AS bad_fields
FROM parsed
