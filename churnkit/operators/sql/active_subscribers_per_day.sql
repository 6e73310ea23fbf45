-- Distinct active subscriptions and customers on every day of 2005-2014.
SELECT d.on_day,
       count(DISTINCT s.subscriptionid) AS active_subscriptions,
       count(DISTINCT s.customerid) AS active_customers
FROM (SELECT CAST(x AS DATE) AS on_day
      FROM generate_series(DATE '2005-01-01', DATE '2014-12-31', INTERVAL 1 DAY) t(x)) d
LEFT JOIN subscriptions s ON s.startdate <= d.on_day AND d.on_day <= s.enddate
GROUP BY d.on_day
