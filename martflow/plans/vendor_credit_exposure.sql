-- Sales value through vendors per credit rating and active flag.
SELECT VendorCreditRating, VendorActiveFlag, CAST(count(DISTINCT VendorID) AS BIGINT) AS vendors,
       CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(OrderValue) AS DECIMAL(38,2)) AS order_value
FROM ({{build_sales_fact}}) f
GROUP BY ALL
