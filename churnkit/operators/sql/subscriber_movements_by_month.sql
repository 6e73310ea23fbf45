-- Customers who joined, returned and left between one month start and the next.
WITH starts AS (
  SELECT CAST(unnest(generate_series(DATE '2006-01-01', DATE '2013-01-01', INTERVAL 1 MONTH)) AS DATE) AS d),
active AS (
  SELECT DISTINCT d, customerid FROM starts JOIN subscriptions ON d BETWEEN startdate AND enddate
  WHERE customerid IS NOT NULL),
firsts AS (
  SELECT customerid, min(startdate) AS first_start FROM subscriptions WHERE customerid IS NOT NULL GROUP BY customerid),
pairs AS (
  SELECT month, customerid, bool_or(was) AS was, bool_or(is_now) AS is_now FROM (
    SELECT d AS month, customerid, true AS was, false AS is_now FROM active
    UNION ALL SELECT CAST(d - INTERVAL 1 MONTH AS DATE), customerid, false, true FROM active)
  GROUP BY month, customerid)
SELECT d AS month,
       count(*) FILTER (WHERE was) AS opening,
       count(*) FILTER (WHERE is_now AND NOT was AND first_start > d) AS joined,
       count(*) FILTER (WHERE is_now AND NOT was AND first_start <= d) AS returned,
       count(*) FILTER (WHERE was AND NOT is_now) AS lost,
       count(*) FILTER (WHERE is_now) AS closing
FROM starts LEFT JOIN pairs ON month = d LEFT JOIN firsts USING (customerid)
WHERE d <= DATE '2012-12-01' GROUP BY d
