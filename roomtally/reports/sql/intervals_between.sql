SELECT DISTINCT feed_id,
       date_diff('day', booked_on, check_in_date)::INTEGER AS lead_days,
       date_diff('month', booked_on, check_in_date)::INTEGER AS lead_months,
       date_diff('year', booked_on, check_in_date)::INTEGER AS lead_years
FROM (SELECT *, (event_timestamp AT TIME ZONE 'UTC')::DATE AS booked_on FROM booking_feed)
