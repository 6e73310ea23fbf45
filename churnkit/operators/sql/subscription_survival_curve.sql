-- Kaplan-Meier estimate over the first spell of each customer, cut off at 2010-01-05.
WITH terms AS (SELECT * FROM subscriptions WHERE customerid IS NOT NULL AND startdate <= enddate),
marked AS (
  SELECT customerid, startdate, enddate, coalesce(startdate > 1 + max(enddate) OVER (
           PARTITION BY customerid ORDER BY startdate, enddate
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS gap
  FROM terms),
placed AS (
  SELECT *, sum(CAST(gap AS INTEGER)) OVER (
           PARTITION BY customerid ORDER BY startdate RANGE UNBOUNDED PRECEDING) AS gaps
  FROM marked),
spells AS (
  SELECT min(startdate) AS began, max(enddate) AS ended FROM placed WHERE gaps = 0
  GROUP BY customerid HAVING min(startdate) <= DATE '2010-01-05'),
lengths AS (
  SELECT ended < DATE '2010-01-05' AS has_left, least(ended, DATE '2010-01-05') - began + 1 AS days FROM spells),
ends AS (SELECT days, count(*) AS leavers FROM lengths WHERE has_left GROUP BY days),
risk AS (
  SELECT e.days, count(*) AS at_risk, any_value(leavers) AS leavers
  FROM ends e JOIN lengths l ON l.days >= e.days GROUP BY e.days)
SELECT CAST(r.days AS INTEGER) AS days, any_value(r.at_risk) AS at_risk, any_value(r.leavers) AS leavers,
       product(1 - s.leavers / s.at_risk) AS survival
FROM risk r JOIN risk s ON s.days <= r.days GROUP BY r.days
