SELECT 'total' AS section, 1::BIGINT AS position, NULL::DATE AS stat_date, NULL::VARCHAR AS label,
       count(*) AS bookings, NULL::DOUBLE AS revenue, NULL::DOUBLE AS avg_price
FROM ${warehouse_bookings}
UNION ALL
SELECT 'hotels', row_number() OVER (ORDER BY round(total_revenue, 2) DESC, stat_date, hotel_name),
       stat_date, hotel_name, total_bookings, total_revenue, avg_price
FROM ${stream_daily_hotel_stats}
UNION ALL
SELECT 'payments', row_number() OVER (ORDER BY booking_count DESC, stat_date, payment_method),
       stat_date, payment_method, booking_count, total_revenue, NULL
FROM ${stream_payment_method_stats}
UNION ALL
SELECT 'countries', row_number() OVER (ORDER BY booking_count DESC, stat_date, country) AS place,
       stat_date, country, booking_count, total_revenue, NULL
FROM ${stream_country_stats}
QUALIFY place <= 10
