-- Subscribers with no customer row, with their subscription rows.
SELECT customerid, count(*) AS subscriptions FROM subscriptions s
WHERE customerid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customerid = s.customerid)
GROUP BY customerid
