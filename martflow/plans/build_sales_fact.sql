-- The sales fact, written for DuckDB as an independent statement of the same rules.
-- Tax and freight shares use integer arithmetic on cents so the 8-place rounding
-- (half away from zero) is exact: DuckDB divides decimals as doubles.
WITH pv AS (
    SELECT p.ProductID AS ProductId, p.ProductName, p.ModelName, p.MakeFlag,
           p.StandardCost, p.ListPrice, pc.CategoryName, psc.SubCategoryName,
           vp.VendorID, v.VendorName, v.AccountNumber AS VendorAccountNumber,
           v.CreditRating AS VendorCreditRating, v.ActiveFlag AS VendorActiveFlag
    FROM products p
    JOIN product_subcategories psc ON p.SubCategoryID = psc.SubCategoryID
    JOIN product_categories pc ON psc.CategoryID = pc.CategoryID
    JOIN vendor_product vp ON p.ProductID = vp.ProductID
    JOIN vendor_accounts v ON vp.VendorID = v.VendorID
),
base AS (
    SELECT o.SalesOrderID AS OrderId, o.SalesOrderDetailID, o.OrderDate, o.OrderQty,
           o.UnitPrice, o.UnitPriceDiscount, o.ShipDate, o.DueDate,
           c.CustomerID AS CustomerId, c.FullName AS CustomerName, pv.*,
           o.TaxAmt, o.Freight,
           o.OrderQty * (o.UnitPrice - o.UnitPrice * o.UnitPriceDiscount) AS v
    FROM order_lines o
    JOIN customers c ON o.CustomerID = c.CustomerID
    JOIN pv ON o.ProductID = pv.ProductId
),
counted AS (
    SELECT *, COUNT(*) OVER (PARTITION BY OrderId) AS n,
           CAST(TaxAmt * 100 AS HUGEINT) AS tax_cents,
           CAST(Freight * 100 AS HUGEINT) AS freight_cents
    FROM base
),
shared AS (
    SELECT *,
        CAST(sign(tax_cents) * ((2 * abs(tax_cents) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0))
            * 0.00000001 AS t8,
        CAST(sign(freight_cents) * ((2 * abs(freight_cents) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0))
            * 0.00000001 AS f8
    FROM counted
),
ext AS (SELECT *, v + t8 + f8 AS e8 FROM shared)
SELECT SalesOrderDetailID, OrderId, OrderDate, OrderQty, UnitPrice, UnitPriceDiscount,
       ShipDate, DueDate, CustomerId, CustomerName, ProductId, ProductName, ModelName, MakeFlag,
       CAST(StandardCost AS DECIMAL(18,2)) AS StandardCost,
       CAST(ListPrice AS DECIMAL(18,2)) AS ListPrice,
       CategoryName, SubCategoryName, VendorID, VendorName, VendorAccountNumber,
       VendorCreditRating, VendorActiveFlag,
       CASE WHEN isodow(OrderDate) <= 5 THEN 'Weekday' ELSE 'Weekend' END AS DayType,
       dayname(OrderDate) AS Day,
       left(dayname(OrderDate), 3) AS DayShort,
       'Q' || CAST(quarter(OrderDate) AS VARCHAR) AS Quarter,
       CAST(year(OrderDate) AS VARCHAR) || '-Q' || CAST(quarter(OrderDate) AS VARCHAR) AS QuarterYear,
       CAST(month(OrderDate) AS BIGINT) AS Month,
       strftime(OrderDate, '%b %Y') AS MonthName,
       CAST(year(OrderDate) AS VARCHAR) || '-' || CAST(month(OrderDate) AS VARCHAR) AS MonthYear,
       CAST(ceil(day(OrderDate) / 7) AS BIGINT) AS Week,
       'Wk-' || CAST(CAST(ceil(day(OrderDate) / 7) AS BIGINT) AS VARCHAR) AS WeekName,
       CAST(year(OrderDate) AS BIGINT) AS Year,
       CAST(date_diff('day', OrderDate, ShipDate) AS BIGINT) AS DeliveryTAT,
       CASE WHEN ShipDate < DueDate THEN 'Early' WHEN ShipDate = DueDate THEN 'Normal'
            WHEN ShipDate > DueDate THEN 'Late' END AS ShipmentStatus,
       CASE WHEN MakeFlag THEN 'Manufactured' WHEN NOT MakeFlag THEN 'Purchased' END AS ProductType,
       CAST(round(v, 2) AS DECIMAL(18,2)) AS OrderValue,
       CAST(round(t8, 2) AS DECIMAL(18,2)) AS TaxAmount,
       CAST(round(f8, 2) AS DECIMAL(18,2)) AS FreightAmount,
       CAST(round(e8, 2) AS DECIMAL(18,2)) AS ExtendedAmount,
       CAST(round(SUM(e8) OVER (PARTITION BY OrderId), 2) AS DECIMAL(18,2)) AS SubTotal
FROM ext
