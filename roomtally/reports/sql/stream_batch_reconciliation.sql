SELECT booking_id,
       CASE WHEN b.booking_id IS NULL THEN 'only_stream'
            WHEN s.booking_id IS NULL THEN 'only_batch'
            WHEN abs(s.total_price_usd - b.total_price_usd) > 0.005 THEN 'price_differs'
       END AS finding,
       s.total_price_usd AS stream_price, b.total_price_usd AS batch_price
FROM ${warehouse_bookings} s
FULL JOIN ${stg_bookings} b USING (booking_id)
WHERE finding IS NOT NULL
