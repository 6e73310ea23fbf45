-- Confusion matrix of the always-no-churn baseline over the 2010-01-05 modelling table.
WITH m AS (
WITH churned AS (
  SELECT DISTINCT customerid FROM subscriptions
  WHERE customerid NOT IN (SELECT customerid FROM subscriptions
                           WHERE DATE '2010-01-05' BETWEEN startdate AND enddate)
    AND customerid NOT IN (SELECT customerid FROM subscriptions GROUP BY customerid
                           HAVING min(startdate) > DATE '2010-01-05')),
labels AS (
  SELECT DISTINCT customerid,
         coalesce(customerid IN (SELECT customerid FROM churned), false) AS churn
  FROM subscriptions WHERE startdate < DATE '2010-01-05'),
feats AS (
  SELECT customerid, count(DISTINCT productid) AS numproducts,
         CAST(max(enddate) - min(startdate) AS INTEGER) AS customerlifetime,
         count(DISTINCT subscriptionid) AS numsubscriptions, sum(totalprice) AS totalpaid
  FROM subscriptions GROUP BY customerid),
credits AS (
  SELECT s.customerid, sum(c.amount) AS totalcredit, count(c.creditid) AS numcredits
  FROM credit c LEFT JOIN subscriptions s ON c.subscriptionid = s.subscriptionid
  WHERE c.creditscore = 'COM' AND c.processingdate < DATE '2010-01-05'
  GROUP BY s.customerid),
prior AS (
  SELECT customerid, count(complaintid) AS numcomplaints
  FROM complaints WHERE complaintdate < DATE '2010-01-05' GROUP BY customerid)
SELECT l.customerid, l.churn, f.numproducts, f.customerlifetime, f.numsubscriptions, f.totalpaid,
       coalesce(cr.totalcredit, 0) AS totalcredit, coalesce(cr.numcredits, 0) AS numcredits,
       coalesce(p.numcomplaints, 0) AS numcomplaints,
       coalesce(l.customerid IN (SELECT customerid FROM subscriptions
                                 WHERE productid = '4'), false) AS badproduct
FROM labels l
LEFT JOIN feats f ON l.customerid = f.customerid
LEFT JOIN credits cr ON l.customerid = cr.customerid
LEFT JOIN prior p ON l.customerid = p.customerid
),
grid AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true)) g(actual, predicted))
SELECT g.actual, g.predicted,
       (SELECT count(*) FROM m WHERE m.churn = g.actual AND NOT g.predicted) AS n
FROM grid g
