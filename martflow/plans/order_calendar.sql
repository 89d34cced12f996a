-- Calendar labels per distinct order date.
SELECT OrderDate,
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
       CAST(year(OrderDate) AS BIGINT) AS Year
FROM (SELECT DISTINCT OrderDate FROM order_lines)
