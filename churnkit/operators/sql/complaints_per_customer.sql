-- Complaints per customer over all dates; the NULL group counts 0.
SELECT count(customerid) AS numcomplaints, customerid FROM complaints GROUP BY customerid
