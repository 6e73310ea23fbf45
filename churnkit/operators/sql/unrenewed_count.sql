-- Subscription rows never renewed.
SELECT count(*) AS n FROM subscriptions WHERE renewaldate IS NULL
