-- Yearly snapshots of current subscribers with what was known then, and the outcome a year later.
WITH days AS (
  SELECT make_date(y, 1, 5) AS snapshot, make_date(y + 1, 1, 5) AS later FROM (SELECT unnest(range(2006, 2012)) AS y)),
current AS (
  SELECT snapshot, customerid,
         NOT coalesce(bool_or(later BETWEEN startdate AND enddate), false) AS churn,
         count(DISTINCT productid) FILTER (WHERE startdate < snapshot) AS numproducts,
         max(enddate) FILTER (WHERE startdate < snapshot) - min(startdate) FILTER (WHERE startdate < snapshot) AS customerlifetime,
         count(DISTINCT subscriptionid) FILTER (WHERE startdate < snapshot) AS numsubscriptions,
         sum(totalprice) FILTER (WHERE startdate < snapshot) AS totalpaid,
         coalesce(bool_or(productid = '4') FILTER (WHERE startdate < snapshot), false) AS badproduct
  FROM days CROSS JOIN subscriptions WHERE customerid IS NOT NULL
  GROUP BY snapshot, customerid
  HAVING bool_or(startdate < snapshot) AND bool_or(snapshot BETWEEN startdate AND enddate)),
credits AS (
  SELECT snapshot, s.customerid, sum(amount) AS totalcredit, count(creditid) AS numcredits
  FROM days JOIN credit c ON c.processingdate < snapshot AND c.creditscore = 'COM'
  JOIN subscriptions s USING (subscriptionid) GROUP BY snapshot, s.customerid),
prior AS (
  SELECT snapshot, customerid, count(complaintid) AS numcomplaints
  FROM days JOIN complaints ON complaintdate < snapshot GROUP BY snapshot, customerid)
SELECT snapshot, customerid, churn, numproducts, customerlifetime, numsubscriptions, totalpaid,
       coalesce(totalcredit, 0) AS totalcredit, coalesce(numcredits, 0) AS numcredits,
       coalesce(numcomplaints, 0) AS numcomplaints, badproduct
FROM current LEFT JOIN credits USING (snapshot, customerid) LEFT JOIN prior USING (snapshot, customerid)
