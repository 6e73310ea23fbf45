-- Each complaint credit and holder beside the holder's latest complaint up to the credit's day.
WITH paid AS (
  SELECT row_number() OVER () AS n, c.*, h.customerid
  FROM credit c LEFT JOIN (
    SELECT DISTINCT subscriptionid, customerid FROM subscriptions
    WHERE subscriptionid IS NOT NULL AND customerid IS NOT NULL) h USING (subscriptionid)
  WHERE c.creditscore = 'COM'),
earlier AS (
  SELECT p.n, k.complaintid, k.complaintdate,
         row_number() OVER (PARTITION BY p.n ORDER BY k.complaintdate DESC, k.complaintid DESC NULLS LAST) AS nth
  FROM paid p JOIN complaints k ON k.customerid = p.customerid AND k.complaintdate <= p.processingdate)
SELECT creditid, customerid, processingdate, amount, complaintid, complaintdate,
       processingdate - complaintdate AS days_waited
FROM paid LEFT JOIN (SELECT * FROM earlier WHERE nth = 1) USING (n)
