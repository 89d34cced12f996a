-- Header amounts against lines, and header agreement across an order's rows.
WITH raw AS (SELECT SalesOrderID, count(*) AS rows FROM order_lines GROUP BY 1),
d AS (SELECT SalesOrderID, count(*) AS distinct_rows, sum(LineTotal) AS line_total,
             count(DISTINCT (OrderDate, DueDate, EmployeeID, CustomerID, SubTotal, TaxAmt, Freight, TotalDue)) = 1 AS hc,
             min(SubTotal) AS st, min(TaxAmt) AS ta, min(Freight) AS fr, min(TotalDue) AS td
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT d.SalesOrderID, CAST(raw.rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(line_total AS DECIMAL(28,2)) AS line_total, hc AS header_consistent,
       CASE WHEN hc THEN st = line_total END AS subtotal_ok,
       CASE WHEN hc THEN td = st + ta + fr END AS totaldue_ok
FROM d JOIN raw ON d.SalesOrderID = raw.SalesOrderID
