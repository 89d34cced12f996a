-- Product pairs bought together in at least five orders, with support and confidence.
WITH b AS (SELECT DISTINCT SalesOrderID, ProductID FROM order_lines WHERE ProductID IS NOT NULL),
po AS (SELECT ProductID, count(*) AS n FROM b GROUP BY 1),
pr AS (SELECT x.ProductID AS product_a, y.ProductID AS product_b, count(*) AS t
       FROM b x JOIN b y ON x.SalesOrderID = y.SalesOrderID AND x.ProductID < y.ProductID GROUP BY 1, 2)
SELECT product_a, product_b, CAST(t AS BIGINT) AS orders_together,
       t / (SELECT count(DISTINCT SalesOrderID) FROM order_lines) AS support,
       t / pa.n AS confidence_ab, t / pb.n AS confidence_ba
FROM pr JOIN po pa ON pr.product_a = pa.ProductID JOIN po pb ON pr.product_b = pb.ProductID
WHERE t >= 5
