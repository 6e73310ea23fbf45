-- Row and NULL counts of every column of the six tables.
SELECT 'customers' AS table_name, 'customerid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE customerid IS NULL) AS nulls FROM customers
UNION ALL SELECT 'customers' AS table_name, 'gender' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE gender IS NULL) AS nulls FROM customers
UNION ALL SELECT 'customers' AS table_name, 'dob' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE dob IS NULL) AS nulls FROM customers
UNION ALL SELECT 'customers' AS table_name, 'district' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE district IS NULL) AS nulls FROM customers
UNION ALL SELECT 'customers' AS table_name, 'zip' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE zip IS NULL) AS nulls FROM customers
UNION ALL SELECT 'customers' AS table_name, 'streetid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE streetid IS NULL) AS nulls FROM customers
UNION ALL SELECT 'formula' AS table_name, 'formulaid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE formulaid IS NULL) AS nulls FROM formula
UNION ALL SELECT 'formula' AS table_name, 'formulacode' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE formulacode IS NULL) AS nulls FROM formula
UNION ALL SELECT 'formula' AS table_name, 'formulatype' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE formulatype IS NULL) AS nulls FROM formula
UNION ALL SELECT 'formula' AS table_name, 'duration' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE duration IS NULL) AS nulls FROM formula
UNION ALL SELECT 'subscriptions' AS table_name, 'subscriptionid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE subscriptionid IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'customerid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE customerid IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'productid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE productid IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'pattern' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE pattern IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'startdate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE startdate IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'enddate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE enddate IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'nbrnewspapers' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE nbrnewspapers IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'nbrstart' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE nbrstart IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'renewaldate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE renewaldate IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'paymenttype' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE paymenttype IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'paymentstatus' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE paymentstatus IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'paymentdate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE paymentdate IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'formulaid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE formulaid IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'grossformulaprice' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE grossformulaprice IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'netformulaprice' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE netformulaprice IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'netnewspaperprice' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE netnewspaperprice IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'productdiscount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE productdiscount IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'formuladiscount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE formuladiscount IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'totaldiscount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE totaldiscount IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'totalprice' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE totalprice IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'totalcredit' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE totalcredit IS NULL) AS nulls FROM subscriptions
UNION ALL SELECT 'delivery' AS table_name, 'deliveryid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE deliveryid IS NULL) AS nulls FROM delivery
UNION ALL SELECT 'delivery' AS table_name, 'subscriptionid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE subscriptionid IS NULL) AS nulls FROM delivery
UNION ALL SELECT 'delivery' AS table_name, 'deliverytype' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE deliverytype IS NULL) AS nulls FROM delivery
UNION ALL SELECT 'delivery' AS table_name, 'deliveryclass' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE deliveryclass IS NULL) AS nulls FROM delivery
UNION ALL SELECT 'delivery' AS table_name, 'deliverycontext' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE deliverycontext IS NULL) AS nulls FROM delivery
UNION ALL SELECT 'delivery' AS table_name, 'startdate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE startdate IS NULL) AS nulls FROM delivery
UNION ALL SELECT 'delivery' AS table_name, 'enddate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE enddate IS NULL) AS nulls FROM delivery
UNION ALL SELECT 'complaints' AS table_name, 'complaintid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE complaintid IS NULL) AS nulls FROM complaints
UNION ALL SELECT 'complaints' AS table_name, 'customerid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE customerid IS NULL) AS nulls FROM complaints
UNION ALL SELECT 'complaints' AS table_name, 'productid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE productid IS NULL) AS nulls FROM complaints
UNION ALL SELECT 'complaints' AS table_name, 'complaintdate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE complaintdate IS NULL) AS nulls FROM complaints
UNION ALL SELECT 'complaints' AS table_name, 'complainttype' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE complainttype IS NULL) AS nulls FROM complaints
UNION ALL SELECT 'complaints' AS table_name, 'solutiontype' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE solutiontype IS NULL) AS nulls FROM complaints
UNION ALL SELECT 'complaints' AS table_name, 'feedbacktype' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE feedbacktype IS NULL) AS nulls FROM complaints
UNION ALL SELECT 'credit' AS table_name, 'creditid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE creditid IS NULL) AS nulls FROM credit
UNION ALL SELECT 'credit' AS table_name, 'subscriptionid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE subscriptionid IS NULL) AS nulls FROM credit
UNION ALL SELECT 'credit' AS table_name, 'actiontype' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE actiontype IS NULL) AS nulls FROM credit
UNION ALL SELECT 'credit' AS table_name, 'processingdate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE processingdate IS NULL) AS nulls FROM credit
UNION ALL SELECT 'credit' AS table_name, 'creditscore' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE creditscore IS NULL) AS nulls FROM credit
UNION ALL SELECT 'credit' AS table_name, 'amount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE amount IS NULL) AS nulls FROM credit
UNION ALL SELECT 'credit' AS table_name, 'nbrnewspapers' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE nbrnewspapers IS NULL) AS nulls FROM credit
