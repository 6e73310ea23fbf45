-- Customers with nothing active on 2010-01-05, late joiners excluded (SQL NOT IN rules).
SELECT DISTINCT customerid FROM subscriptions
WHERE customerid NOT IN (SELECT customerid FROM subscriptions
                         WHERE DATE '2010-01-05' BETWEEN startdate AND enddate)
  AND customerid NOT IN (SELECT customerid FROM subscriptions GROUP BY customerid
                         HAVING min(startdate) > DATE '2010-01-05')
