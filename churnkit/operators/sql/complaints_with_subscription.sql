-- Each complaint beside the subscription that ran on its date and began last.
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM complaints),
fitting AS (
  SELECT c.n, s.subscriptionid, s.startdate
  FROM numbered c JOIN subscriptions s
    ON s.customerid = c.customerid AND c.complaintdate BETWEEN s.startdate AND s.enddate
   AND (c.productid IS NULL OR s.productid = c.productid)
  WHERE s.subscriptionid IS NOT NULL),
chosen AS (
  SELECT n, count(DISTINCT subscriptionid) AS running,
         max((startdate, subscriptionid)) AS latest
  FROM fitting GROUP BY n)
SELECT complaintid, customerid, productid, complaintdate, latest[2] AS subscriptionid,
       complaintdate - latest[1] AS day_of_term, coalesce(running, 0) AS running
FROM numbered LEFT JOIN chosen USING (n)
