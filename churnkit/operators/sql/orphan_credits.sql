-- Credits pointing at no stored subscription.
SELECT * FROM credit c WHERE c.subscriptionid IS NULL
   OR NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscriptionid = c.subscriptionid)
