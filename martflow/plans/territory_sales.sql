-- Orders and revenue by the selling employee's group, country and territory.
SELECT e."Group", e.Country, e.Territory, CAST(count(DISTINCT l.SalesOrderID) AS BIGINT) AS orders,
       CAST(round(sum(l.OrderQty * l.UnitPrice * (1 - l.UnitPriceDiscount)), 2) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN employees e ON l.EmployeeID = e.EmployeeID
GROUP BY 1, 2, 3
