-- All subscription rows.
SELECT count(*) AS n FROM subscriptions
