-- Churn at 2010-01-05 by product, payment type and district with all subtotals.
WITH summary AS (
  SELECT customerid, min(startdate) AS first_start,
         coalesce(bool_or(startdate <= DATE '2010-01-05' AND enddate >= DATE '2010-01-05'), false) AS active
  FROM subscriptions GROUP BY customerid),
facts AS (
  SELECT coalesce(bool_or(active), false) OR coalesce(bool_or(first_start > DATE '2010-01-05'), false) AS null_excluded
  FROM summary WHERE customerid IS NULL),
labels AS (
  SELECT customerid, NOT active AND NOT null_excluded AS churn
  FROM summary, facts WHERE customerid IS NOT NULL AND first_start < DATE '2010-01-05'),
held AS (SELECT DISTINCT customerid, productid, paymenttype FROM subscriptions WHERE startdate < DATE '2010-01-05'),
places AS (SELECT DISTINCT customerid, district FROM customers WHERE district IS NOT NULL),
everything AS (SELECT * FROM labels JOIN held USING (customerid) LEFT JOIN places USING (customerid))
SELECT grouping(productid) = 0 AS by_product, grouping(paymenttype) = 0 AS by_payment, grouping(district) = 0 AS by_district,
       productid, paymenttype, district, count(DISTINCT customerid) AS customers,
       count(DISTINCT customerid) FILTER (churn) AS churned,
       count(DISTINCT customerid) FILTER (churn) / count(DISTINCT customerid) AS churn_rate
FROM everything GROUP BY CUBE (productid, paymenttype, district)
HAVING count(*) > 0
