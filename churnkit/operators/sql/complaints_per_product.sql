-- Complaints per product over all dates; the NULL group counts 0.
SELECT count(productid) AS productcount, productid FROM complaints GROUP BY productid
