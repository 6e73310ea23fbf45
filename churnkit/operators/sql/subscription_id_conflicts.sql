-- Subscription ids stored more than once: row count and distinct whole rows.
SELECT subscriptionid, count(*) AS n_rows,
       count(DISTINCT (subscriptionid, customerid, productid, pattern, startdate, enddate,
             nbrnewspapers, nbrstart, renewaldate, paymenttype, paymentstatus, paymentdate,
             formulaid, grossformulaprice, netformulaprice, netnewspaperprice, productdiscount,
             formuladiscount, totaldiscount, totalprice, totalcredit)) AS versions
FROM subscriptions WHERE subscriptionid IS NOT NULL
GROUP BY subscriptionid HAVING count(*) > 1
