-- Subscription rows per product.
SELECT productid, count(productid) AS productcount FROM subscriptions GROUP BY productid
