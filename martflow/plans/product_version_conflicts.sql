-- Products with several distinct exported versions.
WITH v AS (SELECT DISTINCT * FROM products)
SELECT ProductID, CAST(count(*) AS BIGINT) AS versions, min(ListPrice) AS min_list_price,
       max(ListPrice) AS max_list_price,
       count(DISTINCT SubCategoryID) + max(CASE WHEN SubCategoryID IS NULL THEN 1 ELSE 0 END) > 1 AS subcategory_conflict
FROM v GROUP BY 1 HAVING count(*) > 1
