-- Distinct products per customer.
SELECT customerid, count(DISTINCT productid) AS numproducts FROM subscriptions GROUP BY customerid
