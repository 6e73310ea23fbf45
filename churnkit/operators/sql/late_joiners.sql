-- Customers whose first start is after 2010-01-05.
SELECT customerid FROM subscriptions GROUP BY customerid
HAVING min(startdate) > DATE '2010-01-05'
