-- Subscription rows begun strictly before 2010-01-05.
SELECT * FROM subscriptions WHERE startdate < DATE '2010-01-05'
