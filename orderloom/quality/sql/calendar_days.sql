-- The days of the calendar dimension.
SELECT DATE '2016-01-01' + CAST(n AS INTEGER) AS full_date FROM range(1200) AS numbers (n)
