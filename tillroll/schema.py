"""Column layouts and types shared by every stage of the job."""

from pyspark.sql import types as T

# The eight column names every sales export must carry, in their fixed order.
REQUIRED_COLUMNS = (
    "customer_id",
    "store_id",
    "product_name",
    "sales_date",
    "sales_person_id",
    "price",
    "quantity",
    "total_cost",
)

# Money is kept exactly in cents.
MONEY = T.DecimalType(18, 2)

# The typed sales fact, in the order the marts and sinks expect.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales_date", T.DateType()),
        T.StructField("sales_person_id", T.LongType()),
        T.StructField("price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_cost", MONEY),
        T.StructField("additional_columns", T.StringType()),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# Conformed rows keep their origin so every sale can be traced to a file line.
CONFORMED_COLUMNS = ("path", "line_no") + FACT_COLUMNS

CUSTOMER_MART_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "customer_address",
    "pincode",
    "phone_number",
    "sales_date",
    "total_cost",
)

SALES_TEAM_MART_COLUMNS = (
    "store_id",
    "sales_person_id",
    "sales_person_first_name",
    "sales_person_last_name",
    "store_manager_name",
    "manager_id",
    "is_manager",
    "sales_person_address",
    "sales_person_pincode",
    "sales_date",
    "total_cost",
    "sales_month",
)

SALES_TEAM_MART_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sales_person_id", T.LongType()),
        T.StructField("sales_person_first_name", T.StringType()),
        T.StructField("sales_person_last_name", T.StringType()),
        T.StructField("store_manager_name", T.StringType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("is_manager", T.StringType()),
        T.StructField("sales_person_address", T.StringType()),
        T.StructField("sales_person_pincode", T.StringType()),
        T.StructField("sales_date", T.DateType()),
        T.StructField("total_cost", MONEY),
        T.StructField("sales_month", T.StringType()),
    ]
)

INCENTIVE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sales_person_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("sales_month", T.StringType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("incentive", T.DoubleType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_location", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("updated_date", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

# Ledger statuses: a file taken by a run that has not finished, and a processed file.
TAKEN = "A"
PROCESSED = "I"
