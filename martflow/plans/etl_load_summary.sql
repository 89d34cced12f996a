-- Master extract lines, orders, flagged lines and ETL date range per source system and task.
SELECT SourceSystem, ETL_Task_Name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT SalesOrderID) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE ETL_Delete_Flag) AS BIGINT) AS flagged,
       min(ETL_Date) AS first_etl_date, max(ETL_Date) AS last_etl_date
FROM order_master_lines GROUP BY 1, 2
