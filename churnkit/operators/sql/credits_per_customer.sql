-- Complaint credit totals and counts per subscription holder before 2010-01-05.
SELECT s.customerid, sum(c.amount) AS totalcredit, count(c.creditid) AS numcredits
FROM credit c LEFT JOIN subscriptions s ON c.subscriptionid = s.subscriptionid
WHERE c.creditscore = 'COM' AND c.processingdate < DATE '2010-01-05'
GROUP BY s.customerid
