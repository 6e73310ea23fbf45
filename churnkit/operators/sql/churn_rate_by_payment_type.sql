-- Churn rate at 2010-01-05 by payment type of the terms begun before it.
WITH churned AS (
  SELECT DISTINCT customerid FROM subscriptions
  WHERE customerid NOT IN (SELECT customerid FROM subscriptions
                           WHERE DATE '2010-01-05' BETWEEN startdate AND enddate)
    AND customerid NOT IN (SELECT customerid FROM subscriptions GROUP BY customerid
                           HAVING min(startdate) > DATE '2010-01-05')),
labels AS (
  SELECT DISTINCT customerid,
         coalesce(customerid IN (SELECT customerid FROM churned), false) AS churn
  FROM subscriptions WHERE startdate < DATE '2010-01-05' AND customerid IS NOT NULL)
SELECT h.paymenttype, count(*) AS customers, count(*) FILTER (WHERE l.churn) AS churned,
       count(*) FILTER (WHERE l.churn) / count(*) AS churn_rate
FROM (SELECT DISTINCT customerid, paymenttype FROM subscriptions
      WHERE startdate < DATE '2010-01-05' AND paymenttype IS NOT NULL) h
JOIN labels l ON h.customerid = l.customerid
GROUP BY h.paymenttype
