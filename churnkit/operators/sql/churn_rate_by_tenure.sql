-- Churn rate at 2010-01-05 per whole 365-day year of tenure since the first start.
WITH churned AS (
  SELECT DISTINCT customerid FROM subscriptions
  WHERE customerid NOT IN (SELECT customerid FROM subscriptions
                           WHERE DATE '2010-01-05' BETWEEN startdate AND enddate)
    AND customerid NOT IN (SELECT customerid FROM subscriptions GROUP BY customerid
                           HAVING min(startdate) > DATE '2010-01-05')),
firsts AS (
  SELECT customerid, min(startdate) AS first_start FROM subscriptions
  WHERE customerid IS NOT NULL GROUP BY customerid
  HAVING min(startdate) < DATE '2010-01-05'),
labels AS (
  SELECT f.customerid, f.first_start,
         coalesce(f.customerid IN (SELECT customerid FROM churned), false) AS churn
  FROM firsts f)
SELECT CAST(floor((DATE '2010-01-05' - first_start) / 365) AS INTEGER) AS tenure_years,
       count(*) AS customers, count(*) FILTER (WHERE churn) AS churned,
       count(*) FILTER (WHERE churn) / count(*) AS churn_rate
FROM labels GROUP BY 1
