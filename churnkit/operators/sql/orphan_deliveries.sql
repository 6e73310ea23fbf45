-- Delivery periods pointing at no stored subscription.
SELECT * FROM delivery d WHERE d.subscriptionid IS NULL
   OR NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscriptionid = d.subscriptionid)
