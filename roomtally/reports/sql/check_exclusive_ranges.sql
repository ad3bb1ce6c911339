WITH stays AS (
    SELECT booking_id, user_id, check_in_date, check_out_date,
           lead(check_in_date) OVER (
               PARTITION BY user_id ORDER BY check_in_date, check_out_date, booking_id
           ) AS next_check_in
    FROM bookings
)
SELECT 'gaps_allowed' AS mode, *
FROM stays WHERE check_in_date >= check_out_date OR check_out_date > next_check_in
UNION ALL
SELECT 'gaps_not_allowed', *
FROM stays WHERE check_in_date >= check_out_date OR check_out_date <> next_check_in
UNION ALL
SELECT 'gaps_required', *
FROM stays WHERE check_in_date >= check_out_date OR check_out_date >= next_check_in
UNION ALL
SELECT 'zero_length_allowed', *
FROM stays WHERE check_in_date > check_out_date OR check_out_date > next_check_in
