-- Days from first start to last end per customer.
SELECT customerid, CAST(max(enddate) - min(startdate) AS INTEGER) AS customerlifetime
FROM subscriptions GROUP BY customerid
