SELECT hotel_name,
       count(*) FILTER (payment_method = 'credit_card') AS credit_card,
       count(*) FILTER (payment_method = 'paypal') AS paypal,
       count(*) FILTER (payment_method = 'debit_card') AS debit_card,
       count(*) FILTER (payment_method = 'gift_card') AS gift_card
FROM booking_feed
GROUP BY hotel_name
