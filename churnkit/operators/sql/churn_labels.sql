-- Churn label for every customer with a term begun before 2010-01-05.
WITH churned AS (
  SELECT DISTINCT customerid FROM subscriptions
  WHERE customerid NOT IN (SELECT customerid FROM subscriptions
                           WHERE DATE '2010-01-05' BETWEEN startdate AND enddate)
    AND customerid NOT IN (SELECT customerid FROM subscriptions GROUP BY customerid
                           HAVING min(startdate) > DATE '2010-01-05'))
SELECT DISTINCT customerid,
       coalesce(customerid IN (SELECT customerid FROM churned), false) AS churn
FROM subscriptions WHERE startdate < DATE '2010-01-05'
