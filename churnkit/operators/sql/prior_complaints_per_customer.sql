-- Complaints filed before 2010-01-05 per customer, counting complaint ids.
SELECT customerid, count(complaintid) AS numcomplaints
FROM complaints WHERE complaintdate < DATE '2010-01-05' GROUP BY customerid
