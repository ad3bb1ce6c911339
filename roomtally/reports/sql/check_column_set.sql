WITH actual AS (SELECT upper(column_name) AS column_name FROM (DESCRIBE booking_feed)),
expected AS (SELECT upper(column_name) AS column_name FROM (DESCRIBE bookings))
SELECT *, 'unexpected' AS problem FROM (FROM actual EXCEPT FROM expected)
UNION ALL
SELECT *, 'missing' FROM (FROM expected EXCEPT FROM actual)
