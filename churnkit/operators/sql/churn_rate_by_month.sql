-- Labelled and churned customers at every month start 2006-01 .. 2012-12.
WITH months AS (
  SELECT CAST(x AS DATE) AS cutoff
  FROM generate_series(DATE '2006-01-01', DATE '2012-12-01', INTERVAL 1 MONTH) t(x)),
firsts AS (
  SELECT customerid, min(startdate) AS first_start FROM subscriptions
  WHERE customerid IS NOT NULL GROUP BY customerid),
labelled AS (
  SELECT m.cutoff, count(f.customerid) AS labelled
  FROM months m LEFT JOIN firsts f ON f.first_start < m.cutoff GROUP BY m.cutoff),
active AS (
  SELECT m.cutoff, count(DISTINCT s.customerid) AS active_labelled
  FROM months m
  JOIN subscriptions s ON s.startdate <= m.cutoff AND m.cutoff <= s.enddate
  JOIN firsts f ON f.customerid = s.customerid AND f.first_start < m.cutoff
  GROUP BY m.cutoff)
SELECT l.cutoff, l.labelled, l.labelled - coalesce(a.active_labelled, 0) AS churned,
       CASE WHEN l.labelled > 0 THEN (l.labelled - coalesce(a.active_labelled, 0)) / l.labelled END AS churn_rate
FROM labelled l LEFT JOIN active a ON l.cutoff = a.cutoff
