-- Complaints per customer with competition rank, most first.
SELECT numcomplaints, customerid, CAST(rank() OVER (ORDER BY numcomplaints DESC) AS INTEGER) AS complaint_rank
FROM (SELECT count(customerid) AS numcomplaints, customerid FROM complaints GROUP BY customerid)
