-- Holder of every subscription to product '4'.
SELECT customerid FROM subscriptions WHERE productid = '4'
