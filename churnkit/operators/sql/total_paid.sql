-- Sum of prices per customer.
SELECT customerid, sum(totalprice) AS totalpaid FROM subscriptions GROUP BY customerid
