-- NPA delivery periods that started before 2010-01-05.
SELECT * FROM delivery WHERE deliverycontext = 'NPA' AND startdate < DATE '2010-01-05'
