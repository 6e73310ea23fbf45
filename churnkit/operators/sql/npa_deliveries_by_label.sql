-- Labelled customers with an NPA delivery before 2010-01-05, per churn label.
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
SELECT l.churn, count(*) AS customers,
       count(*) FILTER (WHERE l.customerid IN (
         SELECT s.customerid FROM delivery d JOIN subscriptions s ON d.subscriptionid = s.subscriptionid
         WHERE d.deliverycontext = 'NPA' AND d.startdate < DATE '2010-01-05')) AS with_context,
       count(*) FILTER (WHERE l.customerid IN (
         SELECT s.customerid FROM delivery d JOIN subscriptions s ON d.subscriptionid = s.subscriptionid
         WHERE d.deliverycontext = 'NPA' AND d.startdate < DATE '2010-01-05')) / count(*) AS share
FROM labels l GROUP BY l.churn
