-- Per churn label at 2010-01-05: customers credited (COM) before the cutoff, share and mean amount.
WITH churned AS (
  SELECT DISTINCT customerid FROM subscriptions
  WHERE customerid NOT IN (SELECT customerid FROM subscriptions
                           WHERE DATE '2010-01-05' BETWEEN startdate AND enddate)
    AND customerid NOT IN (SELECT customerid FROM subscriptions GROUP BY customerid
                           HAVING min(startdate) > DATE '2010-01-05')),
labels AS (
  SELECT DISTINCT customerid,
         coalesce(customerid IN (SELECT customerid FROM churned), false) AS churn
  FROM subscriptions WHERE startdate < DATE '2010-01-05' AND customerid IS NOT NULL),
credits AS (
  SELECT s.customerid, sum(c.amount) AS totalcredit,
         count(c.creditid) AS numcredits
  FROM credit c JOIN subscriptions s ON c.subscriptionid = s.subscriptionid
  WHERE c.creditscore = 'COM' AND c.processingdate < DATE '2010-01-05' AND s.customerid IS NOT NULL
  GROUP BY s.customerid HAVING count(c.creditid) > 0)
SELECT l.churn, count(*) AS customers, count(cr.numcredits) AS credited,
       count(cr.numcredits) / count(*) AS share,
       avg(cr.totalcredit) AS mean_credit
FROM labels l LEFT JOIN credits cr ON l.customerid = cr.customerid
GROUP BY l.churn
