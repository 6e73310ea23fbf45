-- Complaints before 2010-01-05 by labelled customers per churn label, solution and feedback type.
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
SELECT l.churn, c.solutiontype, c.feedbacktype, count(*) AS complaints
FROM complaints c JOIN labels l ON c.customerid = l.customerid
WHERE c.complaintdate < DATE '2010-01-05'
GROUP BY l.churn, c.solutiontype, c.feedbacktype
