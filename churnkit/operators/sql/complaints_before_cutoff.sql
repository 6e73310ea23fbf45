-- Complaints filed strictly before 2010-01-05.
SELECT * FROM complaints WHERE complaintdate < DATE '2010-01-05'
