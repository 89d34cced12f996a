-- Orders and revenue per year and day type.
SELECT CAST(year(OrderDate) AS BIGINT) AS Year,
       CASE WHEN isodow(OrderDate) <= 5 THEN 'Weekday' ELSE 'Weekend' END AS DayType,
       CAST(count(DISTINCT SalesOrderID) AS BIGINT) AS orders,
       CAST(round(sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)), 2) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1, 2
