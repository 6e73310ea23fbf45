-- Sizes of the cohorts at 2010-01-05.
WITH late AS (SELECT customerid FROM subscriptions GROUP BY customerid
              HAVING min(startdate) > DATE '2010-01-05'),
active AS (SELECT customerid FROM subscriptions WHERE DATE '2010-01-05' BETWEEN startdate AND enddate),
churned AS (SELECT DISTINCT customerid FROM subscriptions
            WHERE customerid NOT IN (SELECT customerid FROM active)
              AND customerid NOT IN (SELECT customerid FROM late)),
retained AS (SELECT DISTINCT customerid FROM active WHERE customerid IS NOT NULL
             AND customerid NOT IN (SELECT customerid FROM late)),
labels AS (SELECT DISTINCT customerid,
                  coalesce(customerid IN (SELECT customerid FROM churned), false) AS churn
           FROM subscriptions WHERE startdate < DATE '2010-01-05')
SELECT (SELECT count(*) FROM late) AS late, (SELECT count(*) FROM churned) AS churned,
       (SELECT count(*) FROM retained) AS retained, (SELECT count(*) FROM labels) AS labelled,
       (SELECT count(*) FROM labels WHERE churn) AS labelled_churned
