-- Complaints before 2010-01-05 by churned customers.
SELECT * FROM complaints WHERE complaintdate < DATE '2010-01-05' AND customerid IN (
  SELECT DISTINCT customerid FROM subscriptions
  WHERE customerid NOT IN (SELECT customerid FROM subscriptions
                           WHERE DATE '2010-01-05' BETWEEN startdate AND enddate)
    AND customerid NOT IN (SELECT customerid FROM subscriptions GROUP BY customerid
                           HAVING min(startdate) > DATE '2010-01-05'))
