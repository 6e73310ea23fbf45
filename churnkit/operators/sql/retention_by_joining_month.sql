-- Of the customers who joined in a month, how many are active 1, 2, ... months later.
WITH firsts AS (
  SELECT customerid, CAST(date_trunc('month', min(startdate)) AS DATE) AS cohort
  FROM subscriptions WHERE customerid IS NOT NULL AND startdate IS NOT NULL GROUP BY customerid),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort),
grid AS (
  SELECT cohort, customers, CAST(months AS INTEGER) AS months, CAST(cohort + to_months(CAST(months AS INTEGER)) AS DATE) AS d
  FROM (SELECT *, unnest(range(1, 1 + date_diff('month', cohort, DATE '2012-12-01'))) AS months FROM sizes)),
hits AS (
  SELECT cohort, d, count(DISTINCT customerid) AS active
  FROM grid JOIN firsts USING (cohort) JOIN subscriptions USING (customerid)
  WHERE d BETWEEN startdate AND enddate GROUP BY cohort, d)
SELECT cohort, months, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM grid LEFT JOIN hits USING (cohort, d)
