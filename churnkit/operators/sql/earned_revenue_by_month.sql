-- Every day of every term earns an equal part of its price.
WITH terms AS (
  SELECT DISTINCT subscriptionid, customerid, productid, startdate, enddate, totalprice
  FROM subscriptions WHERE startdate <= enddate AND totalprice IS NOT NULL),
days AS (
  SELECT *, row_number() OVER () AS term, totalprice / (enddate - startdate + 1) AS daily FROM terms),
spread AS (
  SELECT productid, term, daily, unnest(generate_series(startdate, enddate, INTERVAL 1 DAY)) AS day FROM days)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, productid, sum(daily) AS revenue, count(DISTINCT term) AS terms
FROM spread GROUP BY ALL
