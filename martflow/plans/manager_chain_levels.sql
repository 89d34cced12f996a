-- Depth and top of each employee's reporting chain, by recursive walk from the top.
WITH RECURSIVE walk(id, depth, top) AS (
    SELECT EmployeeID, 0, EmployeeID FROM employees WHERE ManagerID IS NULL
    UNION ALL
    SELECT e.EmployeeID, w.depth + 1, w.top FROM employees e JOIN walk w ON e.ManagerID = w.id
    WHERE w.depth < (SELECT count(*) FROM employees)
)
SELECT e.EmployeeID, CAST(w.depth AS BIGINT) AS depth, w.top AS top_manager_id,
       CASE WHEN w.depth IS NOT NULL THEN w.depth = e.OrganizationLevel END AS level_matches
FROM employees e LEFT JOIN walk w ON e.EmployeeID = w.id
