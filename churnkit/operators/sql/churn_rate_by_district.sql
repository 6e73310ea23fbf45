-- Churn rate at 2010-01-05 per customer district.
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
SELECT d.district, count(*) AS customers, count(*) FILTER (WHERE l.churn) AS churned,
       count(*) FILTER (WHERE l.churn) / count(*) AS churn_rate
FROM labels l LEFT JOIN (SELECT DISTINCT customerid, district FROM customers
                         WHERE district IS NOT NULL) d ON l.customerid = d.customerid
GROUP BY d.district
