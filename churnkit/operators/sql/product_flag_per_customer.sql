-- Whether each subscriber ever held product '4'.
SELECT customerid, coalesce(bool_or(productid = '4'), false) AS badproduct
FROM subscriptions WHERE customerid IS NOT NULL GROUP BY customerid
