-- Each customer's first start and whether it lies after 2010-01-05.
SELECT customerid, min(startdate) AS first_start, min(startdate) > DATE '2010-01-05' AS afterreference
FROM subscriptions GROUP BY customerid
