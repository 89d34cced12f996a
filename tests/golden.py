"""A small hand-built set of landing extracts with known fact results.

The rows are made up for the tests: two categories, four products (one without
a subcategory, one without a vendor), two vendors, and orders that exercise
NULL tax, an unknown customer, a three-decimal discount, a vendor fan-out and
rounding of equal shares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martflow.schemas import LANDING_LINES_DDL

FILES = {
    "productcategories.csv": """CategoryID,CategoryName
1,Bikes
2,Parts""",
    "productsubcategories.csv": """SubCategoryID,CategoryID,SubCategoryName
10,1,Road
20,2,Chains""",
    "products.csv": """ProductID,ProductNumber,ProductName,ModelName,MakeFlag,StandardCost,ListPrice,SubCategoryID
100,BK-100,"Road Bike, 52",R1,1,600.00,1000.00,10
200,CH-200,Chain,,0,8.00,20.24,20
300,CH-300,Link,L1,0,1.00,2.00,20
400,XX-400,Loose,X1,0,1.00,2.00,""",
    "customers.csv": """CustomerID,FirstName,LastName,FullName
1,Ana,Lee,Ana Lee
2,Sam,Roy,Sam Roy""",
    "vendors.csv": """VendorID,VendorName,AccountNumber,CreditRating,ActiveFlag
1,"Acme, Inc.",ACME01,1,1
2,Borealis,BORE01,3,0""",
    "vendorproduct.csv": """ProductID,VendorID
100,1
200,1
200,2
400,1""",
    "employees.csv": """EmployeeID,ManagerID,FirstName,LastName,FullName,JobTitle,OrganizationLevel,MaritalStatus,Gender,Territory,Country,Group
1,,Kim,Oke,Kim Oke,Manager,1,U,U,North,CA,Americas""",
    "orders.csv": """SalesOrderID,SalesOrderDetailID,OrderDate,DueDate,ShipDate,EmployeeID,CustomerID,SubTotal,TaxAmt,Freight,TotalDue,ProductID,OrderQty,UnitPrice,UnitPriceDiscount,LineTotal
1,1,2024-01-08,2024-01-20,2024-01-15,1,1,1862.72,100.00,10.00,1972.72,100,2,1000.00,0.10,1800.00
1,2,2024-01-08,2024-01-20,2024-01-15,1,1,1862.72,100.00,10.00,1972.72,200,3,20.24,0.00,60.72
1,3,2024-01-08,2024-01-20,2024-01-15,1,1,1862.72,100.00,10.00,1972.72,300,1,2.00,0.00,2.00
2,4,2024-06-29,2024-07-06,2024-07-06,1,2,975.00,80.00,25.00,1080.00,100,1,1000.00,0.025,975.00
3,5,2024-12-01,2024-12-05,2024-12-09,1,1,20.24,0.25,0.01,20.50,200,1,20.24,0.00,20.24
4,6,2025-09-16,2025-09-01,2025-09-10,1,2,1000.00,0.00,0.00,1000.00,100,1,1000.00,0.00,1000.00
5,7,2024-02-29,2024-03-12,,1,2,1000.00,,5.00,,100,1,1000.00,0.00,1000.00
6,8,2024-03-04,2024-03-16,2024-03-11,1,99,1000.00,80.00,25.00,1105.00,100,1,1000.00,0.00,1000.00
7,9,2024-03-04,2024-03-16,2024-03-11,1,1,2.00,0.16,0.05,2.21,400,1,2.00,0.00,2.00""",
}
FILES["orders_master.csv"] = "\n".join(
    [FILES["orders.csv"].splitlines()[0]
     + ",SourceSystem,ETL_Date,ETL_User,ETL_Delete_Flag,ETL_Task_Name"]
    + [line + ",erp,2025-01-01,etl,0,import" for line in FILES["orders.csv"].splitlines()[1:]])

FOLDER = "/landing/sales/Data/drop-1"
LANDED = dt.datetime(2025, 1, 1, 12, 0, 0)

# SeqNo, OrderId, ProductId, VendorID, OrderValue, TaxAmount, FreightAmount, ExtendedAmount, SubTotal
EXPECTED_MONEY = [
    (1, 1, 100, 1, "1800.00", "33.33", "3.33", "1836.67", "2031.44"),
    (2, 1, 200, 1, "60.72", "33.33", "3.33", "97.39", "2031.44"),
    (3, 1, 200, 2, "60.72", "33.33", "3.33", "97.39", "2031.44"),
    (4, 2, 100, 1, "970.00", "80.00", "25.00", "1075.00", "1075.00"),
    (5, 3, 200, 1, "20.24", "0.13", "0.01", "20.37", "40.74"),
    (6, 3, 200, 2, "20.24", "0.13", "0.01", "20.37", "40.74"),
    (7, 4, 100, 1, "1000.00", "0.00", "0.00", "1000.00", "1000.00"),
    (8, 5, 100, 1, "1000.00", None, "5.00", None, None),
]

# OrderId, DayType, Day, QuarterYear, MonthName, MonthYear, WeekName, DeliveryTAT, ShipmentStatus
EXPECTED_CALENDAR = [
    (1, "Weekday", "Monday", "2024-Q1", "Jan 2024", "2024-1", "Wk-2", 7, "Early"),
    (2, "Weekend", "Saturday", "2024-Q2", "Jun 2024", "2024-6", "Wk-5", 7, "Normal"),
    (3, "Weekend", "Sunday", "2024-Q4", "Dec 2024", "2024-12", "Wk-1", 8, "Late"),
    (4, "Weekday", "Tuesday", "2025-Q3", "Sep 2025", "2025-9", "Wk-3", -6, "Late"),
    (5, "Weekday", "Thursday", "2024-Q1", "Feb 2024", "2024-2", "Wk-5", None, None),
]


def landing_rows(files: dict[str, str], folder: str = FOLDER, when: dt.datetime = LANDED):
    rows = []
    for name, text in files.items():
        for no, line in enumerate(text.split("\n"), 1):
            rows.append((f"{folder}/{name}", when, no, line))
    return rows


def landing_frame(spark: SparkSession, files: dict[str, str] | None = None, **kw) -> DataFrame:
    return spark.createDataFrame(landing_rows(files or FILES, **kw), LANDING_LINES_DDL)
