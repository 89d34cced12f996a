-- Equal per-row split of order tax and freight, exact at 8 places via integer cents.
WITH b AS (
    SELECT SalesOrderID, SalesOrderDetailID,
           OrderQty * (UnitPrice - UnitPrice * UnitPriceDiscount) AS v,
           COUNT(ProductID) OVER (PARTITION BY SalesOrderID) AS n,
           CAST(TaxAmt * 100 AS HUGEINT) AS tc, CAST(Freight * 100 AS HUGEINT) AS fc
    FROM order_lines
),
s AS (
    SELECT *,
        CASE WHEN n > 0 THEN CAST(sign(tc) * ((2 * abs(tc) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.00000001 END AS t8,
        CASE WHEN n > 0 THEN CAST(sign(fc) * ((2 * abs(fc) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.00000001 END AS f8
    FROM b
),
e AS (SELECT *, v + t8 + f8 AS e8 FROM s)
SELECT SalesOrderID, SalesOrderDetailID,
       CAST(round(v, 2) AS DECIMAL(18,2)) AS OrderValue,
       CAST(round(t8, 2) AS DECIMAL(18,2)) AS TaxAmount,
       CAST(round(f8, 2) AS DECIMAL(18,2)) AS FreightAmount,
       CAST(round(e8, 2) AS DECIMAL(18,2)) AS ExtendedAmount,
       CAST(round(SUM(e8) OVER (PARTITION BY SalesOrderID), 2) AS DECIMAL(18,2)) AS SubTotal
FROM e
