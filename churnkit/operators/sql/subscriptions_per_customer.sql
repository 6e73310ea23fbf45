-- Distinct subscription ids per customer.
SELECT customerid, count(DISTINCT subscriptionid) AS numsubscriptions FROM subscriptions GROUP BY customerid
