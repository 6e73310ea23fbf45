-- Churned customers who returned with a term starting after 2010-01-05.
WITH churned AS (
  SELECT DISTINCT customerid FROM subscriptions
  WHERE customerid NOT IN (SELECT customerid FROM subscriptions
                           WHERE DATE '2010-01-05' BETWEEN startdate AND enddate)
    AND customerid NOT IN (SELECT customerid FROM subscriptions GROUP BY customerid
                           HAVING min(startdate) > DATE '2010-01-05'))
SELECT s.customerid, min(s.startdate) AS first_return,
       CAST(min(s.startdate) - DATE '2010-01-05' AS INTEGER) AS gap_days
FROM subscriptions s JOIN churned c ON s.customerid = c.customerid
WHERE s.startdate > DATE '2010-01-05'
GROUP BY s.customerid
