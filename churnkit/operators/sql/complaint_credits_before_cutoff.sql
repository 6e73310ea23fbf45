-- Complaint credits (code COM) processed strictly before 2010-01-05.
SELECT * FROM credit WHERE creditscore = 'COM' AND processingdate < DATE '2010-01-05'
