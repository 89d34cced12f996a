"""Declared schemas of the staging, fact, target and audit tables.

Staging schemas are Spark DDL strings in CSV field order: landing files are
bound to them by position, never by header name.  The fact and target share
the 41 business columns in one fixed order, which is also the order of the
row signature.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_COLUMNS_DDL = (
    "SalesOrderID bigint, SalesOrderDetailID bigint, OrderDate date, DueDate date, "
    "ShipDate date, EmployeeID bigint, CustomerID bigint, SubTotal decimal(18,2), "
    "TaxAmt decimal(18,2), Freight decimal(18,2), TotalDue decimal(18,2), ProductID bigint, "
    "OrderQty bigint, UnitPrice decimal(18,2), UnitPriceDiscount decimal(18,2), "
    "LineTotal decimal(18,2)"
)

# Staging table name -> (landing file base name, CSV dialect, schema DDL), in import order.
STAGING_TABLES: dict[str, tuple[str, str, str]] = {
    "Customers": ("customers", "plain",
                  "CustomerID bigint, FirstName string, LastName string, FullName string"),
    "Orders": ("orders", "plain", ORDER_COLUMNS_DDL),
    "Employees": ("employees", "plain",
                  "EmployeeID bigint, ManagerID bigint, FirstName string, LastName string, "
                  "FullName string, JobTitle string, OrganizationLevel bigint, "
                  "MaritalStatus string, Gender string, Territory string, Country string, "
                  "`Group` string"),
    "ProductCategories": ("productcategories", "plain",
                          "CategoryID bigint, CategoryName string"),
    "Products": ("products", "quoted",
                 "ProductID bigint, ProductNumber string, ProductName string, ModelName string, "
                 "MakeFlag boolean, StandardCost decimal(10,2), ListPrice decimal(10,2), "
                 "SubCategoryID bigint"),
    "ProductSubCategories": ("productsubcategories", "plain",
                             "SubCategoryID bigint, CategoryID bigint, SubCategoryName string"),
    "VendorProduct": ("vendorproduct", "plain", "ProductID bigint, VendorID bigint"),
    "Vendors": ("vendors", "quoted",
                "VendorID bigint, VendorName string, AccountNumber string, "
                "CreditRating bigint, ActiveFlag boolean"),
    "OrdersMaster": ("orders_master", "plain",
                     ORDER_COLUMNS_DDL + ", SourceSystem string, ETL_Date date, ETL_User string, "
                     "ETL_Delete_Flag boolean, ETL_Task_Name string"),
}

# Warehouse table name of each staging table, as the raw extract tables are named.
STAGING_SOURCE_TABLES = {
    "Customers": "customers",
    "Orders": "order_lines",
    "Employees": "employees",
    "ProductCategories": "product_categories",
    "Products": "products",
    "ProductSubCategories": "product_subcategories",
    "VendorProduct": "vendor_product",
    "Vendors": "vendor_accounts",
    "OrdersMaster": "order_master_lines",
}


def staging_schema(table: str) -> T.StructType:
    return T._parse_datatype_string(STAGING_TABLES[table][2])


# The fact's 41 business columns, in table (and signature) order, with their stored types.
BUSINESS_COLUMNS: list[tuple[str, str]] = [
    ("OrderId", "bigint"), ("OrderDate", "date"), ("OrderQty", "bigint"),
    ("UnitPrice", "decimal(18,2)"), ("UnitPriceDiscount", "decimal(18,2)"),
    ("ShipDate", "date"), ("DueDate", "date"), ("CustomerId", "bigint"),
    ("CustomerName", "string"), ("ProductId", "bigint"), ("ProductName", "string"),
    ("ModelName", "string"), ("MakeFlag", "boolean"), ("StandardCost", "decimal(18,2)"),
    ("ListPrice", "decimal(18,2)"), ("CategoryName", "string"), ("SubCategoryName", "string"),
    ("VendorID", "bigint"), ("VendorName", "string"), ("VendorAccountNumber", "string"),
    ("VendorCreditRating", "bigint"), ("VendorActiveFlag", "boolean"),
    ("DayType", "string"), ("Day", "string"), ("DayShort", "string"), ("Quarter", "string"),
    ("QuarterYear", "string"), ("Month", "bigint"), ("MonthName", "string"),
    ("MonthYear", "string"), ("Week", "bigint"), ("WeekName", "string"), ("Year", "bigint"),
    ("DeliveryTAT", "bigint"), ("ShipmentStatus", "string"), ("ProductType", "string"),
    ("OrderValue", "decimal(18,2)"), ("TaxAmount", "decimal(18,2)"),
    ("FreightAmount", "decimal(18,2)"), ("ExtendedAmount", "decimal(18,2)"),
    ("SubTotal", "decimal(18,2)"),
]
BUSINESS_NAMES = [name for name, _ in BUSINESS_COLUMNS]

# Row lineage columns of the fact and the target.
LINEAGE_COLUMNS: list[tuple[str, str]] = [
    ("EDH_ROW_HASH_NBR", "bigint"), ("EDH_DML_IND", "string"),
    ("EDH_CREAT_TS", "timestamp_ntz"), ("EDH_UPDT_TS", "timestamp_ntz"),
    ("EDH_IS_C_FLG", "boolean"), ("EDH_REPLICATION_SEQUENCE_NUMBER", "string"),
    ("EDH_LINEAGE_ID", "string"), ("EDH_MODIFIED_BY_USER_NAME", "string"),
]
LINEAGE_NAMES = [name for name, _ in LINEAGE_COLUMNS]

# The fact carries the order-line id next to the business columns so rows can be keyed.
FACT_KEY_NAMES = ["OrderId", "SalesOrderDetailID", "VendorID"]

TARGET_DDL = ", ".join(
    ["SeqNo bigint", "SalesOrderDetailID bigint"]
    + [f"{n} {t}" for n, t in BUSINESS_COLUMNS]
    + [f"{n} {t}" for n, t in LINEAGE_COLUMNS]
)

AUDIT_DDL = (
    "Batch_ID string, SP_Name string, Status string, Start_Time timestamp_ntz, "
    "End_Time timestamp_ntz, Description string, `SQL` string, Rows_affected bigint, "
    "Executing_User string"
)

HISTORY_DDL = (
    "query_id bigint, role_name string, user_name string, execution_status string, "
    "start_time timestamp_ntz, end_time timestamp_ntz, query_text string, "
    "rows_produced bigint, step_name string, error_code string, error_message string"
)

PROCEDURES_DDL = "procedure_name string, procedure_owner string, procedure_definition string"

LANDING_LINES_DDL = "file_path string, modified_at timestamp_ntz, line_no bigint, line string"

FACT_DDL = ", ".join(["SalesOrderDetailID bigint"] + [f"{n} {t}" for n, t in BUSINESS_COLUMNS] + ["occ bigint"])

KEY_MAP_DDL = "OrderId bigint, SalesOrderDetailID bigint, VendorID bigint, occ bigint, SeqNo bigint"

RUN_LOG_DDL = "run_at timestamp_ntz, step_no bigint, step_name string, status string, rows_out bigint"

# Every table that the refresh keeps between runs: the twelve warehouse tables, then its own two.
WAREHOUSE_TABLES: dict[str, str] = {
    **{name: ddl for name, (_, _, ddl) in STAGING_TABLES.items()},
    "SalesFact": FACT_DDL,
    "TargetTable": TARGET_DDL,
    "AuditTable": AUDIT_DDL,
    "KeyMap": KEY_MAP_DDL,
    "RunLog": RUN_LOG_DDL,
}
