-- Complaint credits before 2010-01-05 beside their subscription rows, orphans kept.
SELECT c.creditid, c.subscriptionid, c.actiontype, c.processingdate, c.creditscore, c.amount,
       c.nbrnewspapers, s.subscriptionid AS sub_subscriptionid, s.customerid, s.productid,
       s.pattern, s.startdate, s.enddate, s.nbrnewspapers AS sub_nbrnewspapers, s.nbrstart,
       s.renewaldate, s.paymenttype, s.paymentstatus, s.paymentdate, s.formulaid,
       s.grossformulaprice, s.netformulaprice, s.netnewspaperprice, s.productdiscount,
       s.formuladiscount, s.totaldiscount, s.totalprice, s.totalcredit
FROM credit c LEFT JOIN subscriptions s ON c.subscriptionid = s.subscriptionid
WHERE c.creditscore = 'COM' AND c.processingdate < DATE '2010-01-05'
