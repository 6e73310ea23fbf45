-- Churn labels at 2010-01-05 with four subscription features over all dates.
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
  FROM subscriptions GROUP BY customerid)
SELECT l.customerid, l.churn, f.numproducts, f.customerlifetime, f.numsubscriptions, f.totalpaid
FROM labels l LEFT JOIN feats f ON l.customerid = f.customerid
