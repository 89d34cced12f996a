-- Fact rows with their escaped signature and 15-hex-digit MD5 row hash.
WITH f AS ({{build_sales_fact}}),
s AS (
    SELECT f.*, concat_ws('~',
        coalesce(CAST(OrderId AS VARCHAR), '^N'), coalesce(strftime(OrderDate, '%Y%m%d'), '^N'),
        coalesce(CAST(OrderQty AS VARCHAR), '^N'), coalesce(CAST(UnitPrice AS VARCHAR), '^N'),
        coalesce(CAST(UnitPriceDiscount AS VARCHAR), '^N'), coalesce(strftime(ShipDate, '%Y%m%d'), '^N'),
        coalesce(strftime(DueDate, '%Y%m%d'), '^N'), coalesce(CAST(CustomerId AS VARCHAR), '^N'),
        coalesce(replace(replace(CustomerName, '^', '^^'), '~', '^~'), '^N'),
        coalesce(CAST(ProductId AS VARCHAR), '^N'),
        coalesce(replace(replace(ProductName, '^', '^^'), '~', '^~'), '^N'),
        coalesce(replace(replace(ModelName, '^', '^^'), '~', '^~'), '^N'),
        coalesce(CAST(MakeFlag AS VARCHAR), '^N'), coalesce(CAST(StandardCost AS VARCHAR), '^N'),
        coalesce(CAST(ListPrice AS VARCHAR), '^N'),
        coalesce(replace(replace(CategoryName, '^', '^^'), '~', '^~'), '^N'),
        coalesce(replace(replace(SubCategoryName, '^', '^^'), '~', '^~'), '^N'),
        coalesce(CAST(VendorID AS VARCHAR), '^N'),
        coalesce(replace(replace(VendorName, '^', '^^'), '~', '^~'), '^N'),
        coalesce(replace(replace(VendorAccountNumber, '^', '^^'), '~', '^~'), '^N'),
        coalesce(CAST(VendorCreditRating AS VARCHAR), '^N'), coalesce(CAST(VendorActiveFlag AS VARCHAR), '^N'),
        coalesce(DayType, '^N'), coalesce(Day, '^N'), coalesce(DayShort, '^N'), coalesce(Quarter, '^N'),
        coalesce(QuarterYear, '^N'), coalesce(CAST(Month AS VARCHAR), '^N'), coalesce(MonthName, '^N'),
        coalesce(MonthYear, '^N'), coalesce(CAST(Week AS VARCHAR), '^N'), coalesce(WeekName, '^N'),
        coalesce(CAST(Year AS VARCHAR), '^N'), coalesce(CAST(DeliveryTAT AS VARCHAR), '^N'),
        coalesce(ShipmentStatus, '^N'), coalesce(ProductType, '^N'),
        coalesce(CAST(OrderValue AS VARCHAR), '^N'), coalesce(CAST(TaxAmount AS VARCHAR), '^N'),
        coalesce(CAST(FreightAmount AS VARCHAR), '^N'), coalesce(CAST(ExtendedAmount AS VARCHAR), '^N'),
        coalesce(CAST(SubTotal AS VARCHAR), '^N')) AS signature
    FROM f
)
SELECT *, CAST(('0x' || substr(md5(signature), 1, 15)) AS BIGINT) AS EDH_ROW_HASH_NBR
FROM s
