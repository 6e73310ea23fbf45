-- Code values longer than their declared width, trailing blanks removed.
SELECT 'customers' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE length(rtrim(gender)) > 1) AS violations FROM customers
UNION ALL SELECT 'formula', 'formulatype', count(*) FILTER (WHERE length(rtrim(formulatype)) > 3) FROM formula
UNION ALL SELECT 'subscriptions', 'paymenttype', count(*) FILTER (WHERE length(rtrim(paymenttype)) > 2) FROM subscriptions
UNION ALL SELECT 'delivery', 'deliverytype', count(*) FILTER (WHERE length(rtrim(deliverytype)) > 2) FROM delivery
UNION ALL SELECT 'delivery', 'deliveryclass', count(*) FILTER (WHERE length(rtrim(deliveryclass)) > 3) FROM delivery
UNION ALL SELECT 'delivery', 'deliverycontext', count(*) FILTER (WHERE length(rtrim(deliverycontext)) > 3) FROM delivery
UNION ALL SELECT 'credit', 'actiontype', count(*) FILTER (WHERE length(rtrim(actiontype)) > 2) FROM credit
UNION ALL SELECT 'credit', 'creditscore', count(*) FILTER (WHERE length(rtrim(creditscore)) > 3) FROM credit
