-- Distinct complaints whose customer got no complaint credit within 30 days.
SELECT DISTINCT c.* FROM complaints c
WHERE complaintdate IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM credit k JOIN subscriptions s USING (subscriptionid)
  WHERE k.creditscore = 'COM' AND s.customerid = c.customerid
    AND k.processingdate BETWEEN c.complaintdate AND c.complaintdate + 30)
