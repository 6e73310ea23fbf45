-- Subscription rows whose term cannot be used, with the reason.
SELECT *, CASE WHEN startdate IS NULL THEN 'no_start'
               WHEN enddate IS NULL THEN 'no_end'
               ELSE 'ends_before_start' END AS reason
FROM subscriptions
WHERE startdate IS NULL OR enddate IS NULL OR enddate < startdate
