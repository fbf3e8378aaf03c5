"""Declared schemas of the raw source tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps every job's types stable, lets the
Parquet reader prune columns and push filters, and fails fast when a source drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, S, D, B, TS = T.LongType(), T.StringType(), T.DateType(), T.BooleanType(), T.TimestampNTZType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "currencies": _schema(
        ("currency_id", L), ("code", S), ("name", S), ("short_name", S), ("country_name", S)
    ),
    "cities": _schema(("city_id", L), ("name", S), ("region_name", S), ("population", L)),
    "location_types": _schema(("location_type_id", L), ("name", S)),
    "locations": _schema(("location_id", L), ("location_type_id", L), ("location_name", S)),
    "countries": _schema(("country_name", S), ("continent", S), ("region", S)),
    "bank_customers": _schema(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("gender", S),
        ("national_id_number", S), ("date_of_birth", D), ("region_name", S),
        ("phone_number", S), ("is_active", B), ("city_id", L),
    ),
    "bank_employees": _schema(
        ("employee_id", L), ("first_name", S), ("last_name", S), ("national_id_number", S),
        ("job_title", S), ("date_of_birth", D), ("marital_status", S), ("gender", S),
        ("hire_date", D), ("city_id", L),
    ),
    "accounts": _schema(
        ("account_id", L), ("account_number", S), ("allowed_overdraft", MONEY),
        ("customer_id", L), ("currency_id", L), ("employee_id", L),
    ),
    "account_transactions": _schema(
        ("transaction_id", L), ("account_id", L), ("transaction_date", TS), ("amount", MONEY),
        ("location_id", L),
    ),
    "posting_batches": _schema(
        ("posting_batch_id", L), ("posted_on", D), ("first_transaction_id", L), ("last_transaction_id", L)
    ),
    "stock_item_changes": _schema(
        ("stock_item_id", L), ("stock_item", S), ("color", S), ("selling_package", S),
        ("buying_package", S), ("brand", S), ("size", S), ("lead_time_days", L),
        ("quantity_per_outer", L), ("is_chiller_stock", B), ("barcode", S), ("tax_rate", RATE),
        ("unit_price", MONEY), ("recommended_retail_price", MONEY),
        ("typical_weight_per_unit", RATE), ("photo", T.BinaryType()), ("valid_from", TS),
        ("valid_to", TS),
    ),
    "order_changes": _schema(
        ("order_date_key", D), ("order_id", L), ("backorder_id", L), ("description", S),
        ("package", S), ("quantity", L), ("unit_price", MONEY), ("tax_rate", RATE),
        ("total_excluding_tax", MONEY), ("tax_amount", MONEY), ("total_including_tax", MONEY),
        ("city_id", L), ("customer_id", L), ("stock_item_id", L), ("salesperson_id", L),
        ("picker_id", L), ("last_modified_when", TS),
    ),
    "city_changes": _schema(
        ("city_id", L), ("name", S), ("region_name", S), ("population", L), ("valid_from", TS),
        ("valid_to", TS),
    ),
    "purchase_order_changes": _schema(
        ("purchase_order_id", L), ("order_date_key", D), ("supplier_id", L), ("stock_item_id", L),
        ("ordered_outers", L), ("received_outers", L), ("expected_unit_price", MONEY),
        ("last_modified_when", TS),
    ),
    "people": _schema(
        ("person_id", L), ("full_name", S), ("preferred_name", S), ("is_employee", B),
        ("is_salesperson", B),
    ),
}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source table from ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


class Sources:
    """Lazy accessor for the raw tables of one source folder: ``Sources(spark, dir).accounts``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)
