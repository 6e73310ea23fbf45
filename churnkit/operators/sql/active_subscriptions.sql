-- Subscription rows running on 2010-01-05, both ends included.
SELECT * FROM subscriptions
WHERE DATE '2010-01-05' BETWEEN startdate AND enddate
