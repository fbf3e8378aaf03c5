"""Full warehouse load: dimensions, the keyed monthly fact, constraint checks and publishing."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators import quality as Q
from dimforge.operators.ordering import with_index
from dimforge.plans import star
from dimforge.sources.tables import MONEY, RATE, SOURCE_SCHEMAS, Sources
from dimforge.sources.warehouse import Warehouse

# Declared text lengths of the dimension columns (trailing spaces are not counted).
DIMENSION_TEXT_LIMITS = {
    "dim_currency": ("currency_id", {"code": 100, "name": 100, "short_name": 20, "country_name": 100}),
    "dim_customer": (
        "customer_id",
        {
            "first_name": 100, "last_name": 100, "gender": 1, "national_id_number": 15,
            "region_name": 100, "phone_number": 200, "city_name": 50, "region": 50,
        },
    ),
    "dim_employee": (
        "employee_id",
        {
            "first_name": 100, "last_name": 100, "national_id_number": 50, "job_title": 50,
            "marital_status": 1, "gender": 1, "city_name": 50, "region": 50,
        },
    ),
    "dim_account": ("account_id", {"account_number": 20}),
}

# Columns each dimension declares as required.
DIMENSION_REQUIRED = {
    "dim_currency": ["currency_key", "currency_id"],
    "dim_customer": [
        "customer_key", "customer_id", "first_name", "last_name", "is_active", "city_name", "region",
    ],
    "dim_employee": ["employee_key", "employee_id", "first_name", "last_name", "city_name", "region"],
    "dim_account": ["account_key", "account_id"],
}

KEYED_FACT_COLUMNS = [
    "account_details_key", "customer_key", "currency_key", "employee_key", "account_key",
    "date_key", "current_balance", *star.FLOW_COLUMNS,
]


def _t(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, d, True) for n, d in fields])


L, S, D, B, TS = T.LongType(), T.StringType(), T.DateType(), T.BooleanType(), T.TimestampNTZType()
SM, I = T.ShortType(), T.IntegerType()

_STOCK_ITEM = [
    ("stock_item_id", L), ("stock_item", S), ("color", S), ("selling_package", S),
    ("buying_package", S), ("brand", S), ("size", S), ("lead_time_days", L),
    ("quantity_per_outer", L), ("is_chiller_stock", B), ("barcode", S), ("tax_rate", RATE),
    ("unit_price", MONEY), ("recommended_retail_price", MONEY), ("typical_weight_per_unit", RATE),
    ("photo", T.BinaryType()), ("valid_from", TS), ("valid_to", TS),
]
_ORDER = [
    ("order_date_key", D), ("order_id", L), ("backorder_id", L), ("description", S),
    ("package", S), ("quantity", L), ("unit_price", MONEY), ("tax_rate", RATE),
    ("total_excluding_tax", MONEY), ("tax_amount", MONEY), ("total_including_tax", MONEY),
]

# The warehouse's tables by layer: the typed, empty shapes created before any load.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "dimension/currency": _t(
        ("currency_key", L), ("currency_id", L), ("code", S), ("name", S), ("short_name", S),
        ("country_name", S),
    ),
    "dimension/customer": _t(
        ("customer_key", L), ("customer_id", L), ("first_name", S), ("last_name", S),
        ("gender", S), ("national_id_number", S), ("date_of_birth", D), ("region_name", S),
        ("phone_number", S), ("is_active", B), ("city_name", S), ("region", S), ("population", L),
    ),
    "dimension/employee": _t(
        ("employee_key", L), ("employee_id", L), ("first_name", S), ("last_name", S),
        ("national_id_number", S), ("job_title", S), ("date_of_birth", D),
        ("marital_status", S), ("gender", S), ("hire_date", D), ("city_name", S), ("region", S),
        ("population", L),
    ),
    "dimension/account": _t(
        ("account_key", L), ("account_id", L), ("account_number", S), ("allowed_overdraft", MONEY)
    ),
    "dimension/date": _t(
        ("date_key", D), ("day", SM), ("day_suffix", S), ("weekday", SM), ("weekday_name", S),
        ("is_weekend", B), ("is_holiday", B), ("holiday_text", S), ("dow_in_month", SM),
        ("day_of_year", SM), ("week_of_month", SM), ("week_of_year", SM),
        ("iso_week_of_year", SM), ("month", SM), ("month_name", S), ("quarter", SM),
        ("quarter_name", S), ("year", I), ("mmyyyy", S), ("month_year", S),
        ("first_day_of_month", D), ("last_day_of_month", D), ("first_day_of_quarter", D),
        ("last_day_of_quarter", D), ("first_day_of_year", D), ("last_day_of_year", D),
        ("first_day_of_next_month", D), ("first_day_of_next_year", D),
    ),
    "dimension/stock_item": _t(("stock_item_key", L), *_STOCK_ITEM, ("lineage_key", L)),
    "dimension/city": _t(
        ("city_key", L), ("city_id", L), ("name", S), ("region_name", S), ("population", L),
        ("valid_from", TS), ("valid_to", TS), ("lineage_key", L),
    ),
    "fact/account_details": _t(
        ("account_details_key", L), ("customer_key", L), ("currency_key", L),
        ("employee_key", L), ("account_key", L), ("date_key", D), ("current_balance", MONEY),
        ("inflow_count", I), ("inflow_amount", MONEY), ("outflow_count", I),
        ("outflow_amount", MONEY), ("atm_outflow_count", I), ("atm_outflow_amount", MONEY),
    ),
    "fact/order": _t(
        *_ORDER, ("stock_item_key", L), ("city_id", L), ("customer_id", L),
        ("salesperson_id", L), ("picker_id", L), ("last_modified_when", TS), ("lineage_key", L),
    ),
    "fact/purchase": _t(
        ("purchase_order_id", L), ("order_date_key", D), ("supplier_id", L), ("stock_item_key", L),
        ("ordered_outers", L), ("received_outers", L), ("expected_unit_price", MONEY),
        ("last_modified_when", TS), ("lineage_key", L),
    ),
    "integration/city_staging": SOURCE_SCHEMAS["city_changes"],
    "integration/purchase_staging": SOURCE_SCHEMAS["purchase_order_changes"],
    "integration/stock_item_staging": _t(*_STOCK_ITEM),
    "integration/order_staging": _t(
        *_ORDER, ("city_id", L), ("customer_id", L), ("stock_item_id", L),
        ("salesperson_id", L), ("picker_id", L), ("last_modified_when", TS),
    ),
}


def create_warehouse_tables(warehouse: Warehouse) -> DataFrame:
    """Create every warehouse table that does not exist yet, empty and typed (catalog only).

    Returns the inventory: layer, table name and column count of each table.
    """
    spark = warehouse.spark
    warehouse.create(WAREHOUSE_TABLES)
    rows = [
        (name.split("/")[0], name.split("/")[1], len(schema.fields))
        for name, schema in WAREHOUSE_TABLES.items()
    ]
    return spark.createDataFrame(rows, "layer string, table_name string, column_count int")


def smallest_key(dim: DataFrame, business_id: str, key: str) -> DataFrame:
    """(business_id, key) with the smallest key per business id, for fact key lookups."""
    return dim.groupBy(business_id).agg(F.min(key).alias(key))


def keyed_fact(
    fact: DataFrame,
    accounts: DataFrame,
    dim_customer: DataFrame,
    dim_currency: DataFrame,
    dim_employee: DataFrame,
    dim_account: DataFrame,
) -> DataFrame:
    """Swap the fact's business ids for dimension keys and number its rows by account and month.

    An account's row decides all four keys, so they are looked up once per account and the fact is
    joined once.
    """
    keys = (
        accounts.join(smallest_key(dim_customer, "customer_id", "customer_key"), "customer_id", "left")
        .join(smallest_key(dim_currency, "currency_id", "currency_key"), "currency_id", "left")
        .join(smallest_key(dim_employee, "employee_id", "employee_key"), "employee_id", "left")
        .join(smallest_key(dim_account, "account_id", "account_key"), "account_id", "left")
        .select("account_id", "customer_key", "currency_key", "employee_key", "account_key")
    )
    numbered = with_index(fact.join(keys, "account_id", "left"), ["account_id", "date_key"], "account_details_key")
    return numbered.select(*KEYED_FACT_COLUMNS)


@dataclass
class LoadResult:
    fact: DataFrame
    tables: dict[str, DataFrame]
    violations: dict[str, DataFrame] = field(default_factory=dict)
    published: bool = False


def build_star(
    src: Sources,
    calendar: star.CalendarRange = star.CalendarRange(),
) -> LoadResult:
    """Build the five dimensions and the keyed fact, and every check of the load (lazily)."""
    spark = src.spark
    d_currency = star.dim_currency(src.currencies)
    d_customer = star.dim_customer(src.bank_customers, src.cities)
    d_employee = star.dim_employee(src.bank_employees, src.cities)
    d_account = star.dim_account(src.accounts)
    d_date = star.date_dimension(spark, calendar.start, calendar.end)
    monthly = star.monthly_snapshot(
        src.account_transactions,
        src.accounts,
        star.atm_locations(src.locations, src.location_types),
        calendar,
    )
    fact = keyed_fact(monthly, src.accounts, d_customer, d_currency, d_employee, d_account)
    dims = {
        "dim_currency": d_currency,
        "dim_customer": d_customer,
        "dim_employee": d_employee,
        "dim_account": d_account,
    }
    violations = {
        "primary_key": source_primary_key_violations(src, BANK_KEYS),
        "references": source_reference_violations(src),
        "not_null": Q.not_null_violations(
            {n: (dims[n], cols) for n, cols in DIMENSION_REQUIRED.items()}
        ),
        "length": Q.length_violations(
            {n: (dims[n], idc, lim) for n, (idc, lim) in DIMENSION_TEXT_LIMITS.items()}
        ),
        "fact_keys": fact_key_violations(fact, d_customer, d_currency, d_employee, d_account, d_date),
    }
    tables = {
        "dimension/currency": d_currency,
        "dimension/customer": d_customer,
        "dimension/employee": d_employee,
        "dimension/account": d_account,
        "dimension/date": d_date,
        "fact/account_details": fact,
    }
    return LoadResult(fact=fact, tables=tables, violations=violations)


def fact_key_violations(fact, d_customer, d_currency, d_employee, d_account, d_date) -> DataFrame:
    return Q.foreign_key_violations(
        fact,
        {
            "customer_key": (d_customer, "customer_key"),
            "currency_key": (d_currency, "currency_key"),
            "employee_key": (d_employee, "employee_key"),
            "account_key": (d_account, "account_key"),
            "date_key": (d_date, "date_key"),
        },
    )


# Key column of each bank source, and of all sources.
BANK_KEYS = {
    "currencies": "currency_id",
    "cities": "city_id",
    "location_types": "location_type_id",
    "locations": "location_id",
    "bank_customers": "customer_id",
    "bank_employees": "employee_id",
    "accounts": "account_id",
    "account_transactions": "transaction_id",
}
SOURCE_KEYS = BANK_KEYS | {"people": "person_id"}


def source_primary_key_violations(src: Sources, keys: dict[str, str] = SOURCE_KEYS) -> DataFrame:
    return Q.primary_key_violations(
        {t: (src.table(t).select(k), k) for t, k in keys.items()}
    )


def source_reference_violations(src: Sources) -> DataFrame:
    R = Q.Reference
    return Q.reference_violations(
        [
            R("accounts.customer_id", src.accounts, "customer_id", src.bank_customers, "customer_id"),
            R("accounts.currency_id", src.accounts, "currency_id", src.currencies, "currency_id"),
            R("accounts.employee_id", src.accounts, "employee_id", src.bank_employees, "employee_id"),
            R("bank_customers.city_id", src.bank_customers, "city_id", src.cities, "city_id"),
            R("bank_employees.city_id", src.bank_employees, "city_id", src.cities, "city_id"),
            R("account_transactions.account_id", src.account_transactions, "account_id", src.accounts, "account_id"),
            R("account_transactions.location_id", src.account_transactions, "location_id", src.locations, "location_id"),
            R("locations.location_type_id", src.locations, "location_type_id", src.location_types, "location_type_id"),
        ]
    )


def initial_load(
    src: Sources,
    warehouse: Warehouse,
    calendar: star.CalendarRange = star.CalendarRange(),
) -> LoadResult:
    """Build everything, write the violation report, and publish the six tables together only
    when no check reports a violation.  Otherwise the published tables stay as they were."""
    create_warehouse_tables(warehouse)
    result = build_star(src, calendar)
    reports = warehouse.publish({f"report/{check}": df for check, df in result.violations.items()})
    result.violations = {name.split("/", 1)[1]: df for name, df in reports.items()}
    # One job tells whether any written report holds a row.
    counts = [df.select(F.lit(1).alias("v")) for df in result.violations.values()]
    any_rows = counts[0]
    for df in counts[1:]:
        any_rows = any_rows.unionByName(df)
    if any_rows.isEmpty():
        published = warehouse.publish(result.tables)
        result.fact = published["fact/account_details"]
        result.published = True
    return result


def reload_dimension_continuing_keys(
    warehouse: Warehouse, table: str, build, start_fresh: bool = False
) -> DataFrame:
    """Replace a dimension's rows, numbering the new rows after the largest key ever issued.

    ``build(start)`` returns the dimension keyed from ``start``.  Deleting rows (the default)
    keeps the key counter; ``start_fresh`` models truncation, which restarts keys at 1.
    """
    start = 1 if start_fresh else warehouse.max_key_issued(table) + 1
    dim = build(start)
    published = warehouse.publish({table: dim})[table]
    key_col = published.columns[0]
    top = published.agg(F.max(key_col)).first()[0]
    if top is not None:
        warehouse.record_max_key(table, top)
    return published


def replace_calendar(warehouse: Warehouse, fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Replace the published calendar by the days from ``start`` to ``end``, if no fact date is lost.

    Returns the fact dates that the replacement lacks, which are also stored as a report.  If there
    are any, the replacement is refused and the published calendar stays as it is.
    """
    report = "report/calendar_dates"
    lost = warehouse.publish({report: Q.referenced_date_violations(fact, start, end)})[report]
    if lost.isEmpty():
        warehouse.publish({"dimension/date": star.date_dimension(warehouse.spark, start, end)})
    return lost
