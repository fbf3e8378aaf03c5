"""Bank warehouse queries: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw bank tables as ``<name>.parquet``.  The SQL constants below state
several of the results independently, as plain SQL over the same raw tables (DuckDB dialect); the
test suite compares the Spark jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans import ledger as L
from dimforge.plans import cube, posting, star
from dimforge.session import scratch_path
from dimforge.sources.tables import Sources
from dimforge.sources.warehouse import Warehouse, stored


def _snapshot(src: Sources) -> DataFrame:
    return star.monthly_snapshot(
        src.account_transactions,
        src.accounts,
        star.atm_locations(src.locations, src.location_types),
    )


def fact_account_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly account snapshot over the 2019-2024 calendar."""
    return _snapshot(Sources(spark, source_dir))


def fact_account_monthly_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy-compatible monthly snapshot (rows repeat per ledger row, midnight cut, whole units)."""
    src = Sources(spark, source_dir)
    return star.monthly_snapshot_as_written(
        src.account_transactions,
        src.accounts,
        star.atm_locations(src.locations, src.location_types),
    )


def fact_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of customer 1 in currency 1."""
    src = Sources(spark, source_dir)
    return star.sliced_snapshot(
        src.account_transactions,
        src.accounts,
        star.atm_locations(src.locations, src.location_types),
        customer_id=1,
        currency_id=1,
    )


def fact_period_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month, quarter, half-year and year rows per account: flows summed, balance from the latest month."""
    return star.period_rollup(_snapshot(Sources(spark, source_dir)))


def currency_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per currency and month: active accounts, summed month-end balances and flows."""
    return star.currency_month_summary(_snapshot(Sources(spark, source_dir)))


def employee_year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account manager and year: active accounts, account-months and summed flows."""
    return star.employee_year_summary(_snapshot(Sources(spark, source_dir)))


def customer_quarter_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and quarter: active accounts, flows and the quarter-end balance of all accounts."""
    src = Sources(spark, source_dir)
    return star.customer_quarter_summary(
        src.account_transactions,
        src.accounts,
        star.atm_locations(src.locations, src.location_types),
    )


def overdraft_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account-months whose balance is below minus the allowed overdraft, with the shortfall."""
    src = Sources(spark, source_dir)
    return star.overdraft_breaches(_snapshot(src), src.accounts)


def account_balance_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance, transaction count and last transaction of every account at the end of 2024-12-31."""
    src = Sources(spark, source_dir)
    return L.account_balance_as_of(src.account_transactions, src.accounts, dt.date(2024, 12, 31))


def account_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-of-day running balance per account for each day with transactions."""
    return L.account_daily_balance(Sources(spark, source_dir).account_transactions)


def first_transaction_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's earliest transaction (ties to the smallest id)."""
    return L.first_transaction_per_account(Sources(spark, source_dir).account_transactions)


def atm_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct transactions at ATM locations, with the location resolved through its type."""
    src = Sources(spark, source_dir)
    return L.atm_transactions(src.account_transactions, src.locations, src.location_types)


def location_type_month_outflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outflows per location type (case and trailing spaces ignored) and month."""
    src = Sources(spark, source_dir)
    return L.location_type_month_outflows(
        src.account_transactions, src.locations, src.location_types
    )


def ledger_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions the snapshot cannot place or partly ignores, with the first reason (quarantine)."""
    src = Sources(spark, source_dir)
    return stored(L.ledger_rejects(src.account_transactions, src.accounts), "quarantine/ledger")


def dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency dimension keyed 1..n in currency id order."""
    return stored(star.dim_currency(Sources(spark, source_dir).currencies), "dimension/currency")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension left-joined to cities, keyed 1..n in customer id order.

    Missing required values and values over their declared length are stored as reports first.
    """
    from dimforge.operators import quality as Q
    from dimforge.plans import loads

    src, name = Sources(spark, source_dir), "dim_customer"
    wh = _warehouse(spark, "customers")
    customers = star.dim_customer(src.bank_customers, src.cities)
    id_column, limits = loads.DIMENSION_TEXT_LIMITS[name]
    wh.publish({
        "report/not_null": Q.not_null_violations({name: (customers, loads.DIMENSION_REQUIRED[name])}),
        "report/length": Q.length_violations({name: (customers, id_column, limits)}),
    })
    return wh.publish({"dimension/customer": customers})["dimension/customer"]


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension inner-joined to cities, keyed 1..n in employee id order."""
    src = Sources(spark, source_dir)
    return stored(star.dim_employee(src.bank_employees, src.cities), "dimension/employee")


def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account dimension keyed 1..n in account id order."""
    return stored(star.dim_account(Sources(spark, source_dir).accounts), "dimension/account")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar covering the ledger's whole years."""
    ledger = Sources(spark, source_dir).account_transactions
    years = star.ledger_year_range(ledger)
    start, end = years if years else (star.CALENDAR_START, star.CALENDAR_END)
    return stored(star.date_dimension(spark, start, end), "dimension/date")


# --------------------------------------------------------------------------- results stated in SQL

_TX = "(SELECT DISTINCT transaction_id, account_id, transaction_date, amount, location_id FROM account_transactions)"
_ATM = (
    "(SELECT DISTINCT l.location_id FROM locations l JOIN location_types t "
    "ON l.location_type_id = t.location_type_id WHERE lower(rtrim(t.name)) = 'atm')"
)

MONTHLY_SNAPSHOT_SQL = f"""
WITH tx AS {_TX},
atm AS {_ATM},
months AS (
  SELECT DISTINCT t.account_id, last_day(CAST(t.transaction_date AS DATE)) AS date_key
  FROM tx t JOIN accounts a ON a.account_id = t.account_id
  WHERE CAST(t.transaction_date AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
),
bal AS (
  SELECT m.account_id, m.date_key, sum(t.amount) AS current_balance
  FROM months m JOIN tx t ON t.account_id = m.account_id
   AND CAST(t.transaction_date AS DATE) <= m.date_key
  GROUP BY m.account_id, m.date_key
),
flows AS (
  SELECT m.account_id, m.date_key,
    count(*) FILTER (WHERE t.amount > 0) AS inflow_count,
    coalesce(sum(t.amount) FILTER (WHERE t.amount > 0), 0) AS inflow_amount,
    count(*) FILTER (WHERE t.amount < 0) AS outflow_count,
    coalesce(sum(t.amount) FILTER (WHERE t.amount < 0), 0) AS outflow_amount,
    count(*) FILTER (WHERE t.amount < 0 AND t.location_id IN (SELECT location_id FROM atm)) AS atm_outflow_count,
    coalesce(sum(t.amount) FILTER (WHERE t.amount < 0 AND t.location_id IN (SELECT location_id FROM atm)), 0) AS atm_outflow_amount
  FROM months m JOIN tx t ON t.account_id = m.account_id
   AND CAST(t.transaction_date AS DATE) BETWEEN date_trunc('month', m.date_key) AND m.date_key
  GROUP BY m.account_id, m.date_key
)
SELECT m.account_id, m.date_key, a.customer_id, a.currency_id, a.employee_id,
  CAST(b.current_balance AS DECIMAL(18,2)) AS current_balance,
  CAST(f.inflow_count AS INTEGER) AS inflow_count, CAST(f.inflow_amount AS DECIMAL(18,2)) AS inflow_amount,
  CAST(f.outflow_count AS INTEGER) AS outflow_count, CAST(f.outflow_amount AS DECIMAL(18,2)) AS outflow_amount,
  CAST(f.atm_outflow_count AS INTEGER) AS atm_outflow_count,
  CAST(f.atm_outflow_amount AS DECIMAL(18,2)) AS atm_outflow_amount
FROM months m
JOIN accounts a ON a.account_id = m.account_id
LEFT JOIN bal b ON b.account_id = m.account_id AND b.date_key = m.date_key
LEFT JOIN flows f ON f.account_id = m.account_id AND f.date_key = m.date_key
"""

FACT_SLICE_SQL = f"SELECT * FROM ({MONTHLY_SNAPSHOT_SQL}) WHERE customer_id = 1 AND currency_id = 1"

ACCOUNT_BALANCE_AS_OF_SQL = f"""
SELECT a.account_id, CAST(sum(t.amount) AS DECIMAL(18,2)) AS balance,
  CAST(count(t.transaction_id) AS BIGINT) AS transaction_count,
  max(t.transaction_date) AS last_transaction_date
FROM (SELECT DISTINCT account_id FROM accounts) a
LEFT JOIN {_TX} t ON t.account_id = a.account_id
  AND CAST(t.transaction_date AS DATE) <= DATE '2024-12-31'
GROUP BY a.account_id
"""

ACCOUNT_DAILY_BALANCE_SQL = f"""
WITH tx AS {_TX},
days AS (
  SELECT account_id, CAST(transaction_date AS DATE) AS day, count(*) AS transaction_count,
    coalesce(sum(amount), 0) AS day_net
  FROM tx GROUP BY 1, 2
)
SELECT d.account_id, d.day, CAST(d.transaction_count AS BIGINT) AS transaction_count,
  CAST(d.day_net AS DECIMAL(18,2)) AS day_net,
  CAST((SELECT sum(t.amount) FROM tx t WHERE t.account_id = d.account_id
        AND CAST(t.transaction_date AS DATE) <= d.day) AS DECIMAL(18,2)) AS end_of_day_balance
FROM days d
"""

FIRST_TRANSACTION_SQL = """
SELECT account_id, transaction_id, transaction_date, amount, location_id FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id) AS rn
  FROM account_transactions) WHERE rn = 1
"""

ATM_TRANSACTIONS_SQL = f"""
SELECT DISTINCT t.transaction_id, t.account_id, t.transaction_date, t.amount, t.location_id,
  l.location_name, l.location_type_id
FROM account_transactions t JOIN locations l ON l.location_id = t.location_id
JOIN location_types lt ON lt.location_type_id = l.location_type_id
WHERE lower(rtrim(lt.name)) = 'atm'
"""

LOCATION_TYPE_MONTH_OUTFLOWS_SQL = f"""
SELECT lower(rtrim(lt.name)) AS type_name,
  CAST(date_trunc('month', CAST(t.transaction_date AS DATE)) AS DATE) AS month_start,
  CAST(count(*) AS BIGINT) AS outflow_count, CAST(sum(t.amount) AS DECIMAL(18,2)) AS outflow_amount
FROM {_TX} t LEFT JOIN locations l ON l.location_id = t.location_id
LEFT JOIN location_types lt ON lt.location_type_id = l.location_type_id
WHERE t.amount < 0
GROUP BY 1, 2
"""

LEDGER_REJECTS_SQL = f"""
SELECT t.*, CASE
  WHEN t.account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account'
  WHEN CAST(t.transaction_date AS DATE) NOT BETWEEN DATE '2019-01-01' AND DATE '2024-12-31' THEN 'outside_calendar'
  WHEN t.amount IS NULL THEN 'null_amount' END AS reason
FROM {_TX} t
WHERE t.account_id NOT IN (SELECT account_id FROM accounts)
   OR CAST(t.transaction_date AS DATE) NOT BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
   OR t.amount IS NULL
"""

OVERDRAFT_BREACHES_SQL = f"""
SELECT f.account_id, f.date_key, f.current_balance, a.allowed_overdraft,
  CAST(-coalesce(a.allowed_overdraft, 0) - f.current_balance AS DECIMAL(18,2)) AS shortfall
FROM ({MONTHLY_SNAPSHOT_SQL}) f JOIN accounts a ON a.account_id = f.account_id
WHERE f.current_balance IS NOT NULL AND f.current_balance < -coalesce(a.allowed_overdraft, 0)
"""

CURRENCY_MONTH_SUMMARY_SQL = f"""
SELECT currency_id, date_key, CAST(count(*) AS BIGINT) AS accounts_active,
  CAST(sum(current_balance) AS DECIMAL(18,2)) AS balance_total,
  CAST(sum(inflow_count) AS BIGINT) AS inflow_count, CAST(sum(inflow_amount) AS DECIMAL(18,2)) AS inflow_amount,
  CAST(sum(outflow_count) AS BIGINT) AS outflow_count, CAST(sum(outflow_amount) AS DECIMAL(18,2)) AS outflow_amount,
  CAST(sum(atm_outflow_count) AS BIGINT) AS atm_outflow_count,
  CAST(sum(atm_outflow_amount) AS DECIMAL(18,2)) AS atm_outflow_amount
FROM ({MONTHLY_SNAPSHOT_SQL}) GROUP BY currency_id, date_key
"""

EMPLOYEE_YEAR_SUMMARY_SQL = f"""
SELECT employee_id, CAST(year(date_key) AS INTEGER) AS year,
  CAST(count(DISTINCT account_id) AS BIGINT) AS accounts_active, CAST(count(*) AS BIGINT) AS account_months,
  CAST(sum(inflow_count) AS BIGINT) AS inflow_count, CAST(sum(inflow_amount) AS DECIMAL(18,2)) AS inflow_amount,
  CAST(sum(outflow_count) AS BIGINT) AS outflow_count, CAST(sum(outflow_amount) AS DECIMAL(18,2)) AS outflow_amount,
  CAST(sum(atm_outflow_count) AS BIGINT) AS atm_outflow_count,
  CAST(sum(atm_outflow_amount) AS DECIMAL(18,2)) AS atm_outflow_amount
FROM ({MONTHLY_SNAPSHOT_SQL}) GROUP BY employee_id, year(date_key)
"""

CUSTOMER_QUARTER_SUMMARY_SQL = f"""
WITH f AS ({MONTHLY_SNAPSHOT_SQL}),
tx AS {_TX},
act AS (
  SELECT customer_id, CAST(date_trunc('quarter', date_key) AS DATE) AS quarter_start,
    count(DISTINCT account_id) AS accounts_active,
    sum(inflow_count) AS inflow_count, sum(inflow_amount) AS inflow_amount,
    sum(outflow_count) AS outflow_count, sum(outflow_amount) AS outflow_amount,
    sum(atm_outflow_count) AS atm_outflow_count, sum(atm_outflow_amount) AS atm_outflow_amount
  FROM f GROUP BY 1, 2
)
SELECT act.customer_id, act.quarter_start, CAST(act.accounts_active AS BIGINT) AS accounts_active,
  CAST((SELECT sum(t.amount) FROM tx t JOIN accounts a ON a.account_id = t.account_id
        WHERE a.customer_id = act.customer_id
          AND CAST(t.transaction_date AS DATE) <= CAST(act.quarter_start + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
       ) AS DECIMAL(18,2)) AS quarter_end_balance,
  CAST(inflow_count AS BIGINT) AS inflow_count, CAST(inflow_amount AS DECIMAL(18,2)) AS inflow_amount,
  CAST(outflow_count AS BIGINT) AS outflow_count, CAST(outflow_amount AS DECIMAL(18,2)) AS outflow_amount,
  CAST(atm_outflow_count AS BIGINT) AS atm_outflow_count,
  CAST(atm_outflow_amount AS DECIMAL(18,2)) AS atm_outflow_amount
FROM act
"""

DIM_CURRENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY currency_id, code NULLS FIRST, name NULLS FIRST,
    short_name NULLS FIRST, country_name NULLS FIRST) AS BIGINT) AS currency_key, *
FROM (SELECT DISTINCT currency_id, code, name, short_name, country_name FROM currencies)
"""

DIM_ACCOUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY account_id, account_number NULLS FIRST,
    allowed_overdraft NULLS FIRST, customer_id NULLS FIRST, currency_id NULLS FIRST,
    employee_id NULLS FIRST) AS BIGINT) AS account_key, account_id, account_number, allowed_overdraft
FROM (SELECT DISTINCT * FROM accounts)
"""

DIM_EMPLOYEE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY e.employee_id, e.first_name NULLS FIRST, e.last_name NULLS FIRST,
    e.national_id_number NULLS FIRST, e.job_title NULLS FIRST, e.date_of_birth NULLS FIRST,
    e.marital_status NULLS FIRST, e.gender NULLS FIRST, e.hire_date NULLS FIRST, e.city_id NULLS FIRST)
    AS BIGINT) AS employee_key,
  e.employee_id, e.first_name, e.last_name, e.national_id_number, e.job_title, e.date_of_birth,
  e.marital_status, e.gender, e.hire_date, c.name AS city_name, c.region_name AS region, c.population
FROM (SELECT DISTINCT * FROM bank_employees) e JOIN cities c ON c.city_id = e.city_id
"""

DIM_CUSTOMER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY e.customer_id, e.first_name NULLS FIRST, e.last_name NULLS FIRST,
    e.gender NULLS FIRST, e.national_id_number NULLS FIRST, e.date_of_birth NULLS FIRST,
    e.region_name NULLS FIRST, e.phone_number NULLS FIRST, e.is_active NULLS FIRST, e.city_id NULLS FIRST)
    AS BIGINT) AS customer_key,
  e.customer_id, e.first_name, e.last_name, e.gender, e.national_id_number, e.date_of_birth,
  e.region_name, e.phone_number, e.is_active, c.name AS city_name, c.region_name AS region, c.population
FROM (SELECT DISTINCT * FROM bank_customers) e LEFT JOIN cities c ON c.city_id = e.city_id
"""


# --------------------------------------------------------------------------- loads and checks


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, label))


def initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load into a fresh warehouse; returns the keyed fact (published only if checks pass)."""
    from dimforge.plans import loads

    return loads.initial_load(Sources(spark, source_dir), _warehouse(spark, "initial-load")).fact


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source key values stored more than once or null, table by table."""
    from dimforge.plans import loads

    return stored(loads.source_primary_key_violations(Sources(spark, source_dir)), "report/primary_key")


def check_source_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source references that point at a missing parent row."""
    from dimforge.plans import loads

    return stored(loads.source_reference_violations(Sources(spark, source_dir)), "report/references")


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys of the freshly loaded monthly fact that are null or missing from a dimension."""
    from dimforge.plans import loads

    built = loads.build_star(Sources(spark, source_dir))
    return built.violations["fact_keys"]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required dimension columns the load left empty, with their null counts."""
    from dimforge.operators import quality as Q
    from dimforge.plans import loads

    src = Sources(spark, source_dir)
    dims = _dimensions(src)
    return Q.not_null_violations({n: (dims[n], c) for n, c in loads.DIMENSION_REQUIRED.items()})


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension values longer than their declared length, per business id."""
    from dimforge.operators import quality as Q
    from dimforge.plans import loads

    src = Sources(spark, source_dir)
    dims = _dimensions(src)
    return Q.length_violations(
        {n: (dims[n], idc, lim) for n, (idc, lim) in loads.DIMENSION_TEXT_LIMITS.items()}
    )


def _dimensions(src: Sources) -> dict[str, DataFrame]:
    return {
        "dim_currency": star.dim_currency(src.currencies),
        "dim_customer": star.dim_customer(src.bank_customers, src.cities),
        "dim_employee": star.dim_employee(src.bank_employees, src.cities),
        "dim_account": star.dim_account(src.accounts),
    }


def check_referenced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact dates a replacement calendar for 2020-2024 would lack; any of them refuses it."""
    from dimforge.plans import loads

    wh, fact = _calendar_and_fact(spark, source_dir)
    return loads.replace_calendar(wh, fact, dt.date(2020, 1, 1), dt.date(2024, 12, 31))


def _calendar_and_fact(spark: SparkSession, source_dir: str) -> tuple[Warehouse, DataFrame]:
    """A warehouse with the 2019-2024 calendar and the monthly fact, and that fact."""
    wh, fact = _warehouse(spark, "calendar"), "fact/account_monthly"
    calendar = star.date_dimension(spark, star.CALENDAR_START, star.CALENDAR_END)
    return wh, wh.publish({"dimension/date": calendar, fact: _snapshot(Sources(spark, source_dir))})[fact]


def replace_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published calendar after two attempts to replace it, by 2018-2025 and by 2020-2024.

    A replacement that lacks dates of the monthly fact is refused.
    """
    from dimforge.plans import loads

    wh, fact = _calendar_and_fact(spark, source_dir)
    for first, last in ((2018, 2025), (2020, 2024)):
        loads.replace_calendar(wh, fact, dt.date(first, 1, 1), dt.date(last, 12, 31))
    return wh.read("dimension/date")


def dim_reload_continue_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the account dimension, then reload it by deletion: keys continue after the maximum."""
    from dimforge.plans import loads

    accounts = Sources(spark, source_dir).accounts
    wh = _warehouse(spark, "dim-reload")

    def build(start: int) -> DataFrame:
        return star.dim_account(accounts, start)

    loads.reload_dimension_continuing_keys(wh, "dimension/account", build, start_fresh=True)
    return loads.reload_dimension_continuing_keys(wh, "dimension/account", build)


CHECK_PRIMARY_KEY_SQL = """
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in [
        ("currencies", "currency_id"), ("cities", "city_id"), ("location_types", "location_type_id"),
        ("locations", "location_id"), ("bank_customers", "customer_id"),
        ("bank_employees", "employee_id"), ("accounts", "account_id"),
        ("account_transactions", "transaction_id"), ("people", "person_id"),
    ]
) + ")"

CHECK_SOURCE_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS child, CAST(c.{cc} AS BIGINT) AS child_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {c} c WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY c.{cc}"
    for c, cc, p, pc in [
        ("accounts", "customer_id", "bank_customers", "customer_id"),
        ("accounts", "currency_id", "currencies", "currency_id"),
        ("accounts", "employee_id", "bank_employees", "employee_id"),
        ("bank_customers", "city_id", "cities", "city_id"),
        ("bank_employees", "city_id", "cities", "city_id"),
        ("account_transactions", "account_id", "accounts", "account_id"),
        ("account_transactions", "location_id", "locations", "location_id"),
        ("locations", "location_type_id", "location_types", "location_type_id"),
    ]
)

CHECK_REFERENCED_SQL = f"""
SELECT date_key, CAST(count(*) AS BIGINT) AS fact_rows FROM ({MONTHLY_SNAPSHOT_SQL})
WHERE date_key NOT BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' GROUP BY date_key
"""


def fact_account_monthly_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot maintained over two ledger batches split at the median transaction id."""
    from pyspark.sql import functions as F

    from dimforge.plans import snapshot_incremental as SI

    src = Sources(spark, source_dir)
    ledger = src.account_transactions
    atm = star.atm_locations(src.locations, src.location_types)
    wh = _warehouse(spark, "snapshot-incremental")
    b = SI.lower_median_id(ledger)
    if b is None:
        return SI.merge_ledger_batch(wh, ledger, src.accounts, atm)
    SI.merge_ledger_batch(wh, ledger.filter(F.col("transaction_id") <= b), src.accounts, atm)
    return SI.merge_ledger_batch(wh, ledger.filter(F.col("transaction_id") > b), src.accounts, atm)


def ledger_batches_by_posting_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account-month that a day's posting batches add or restate, with its measures after that day."""
    src = Sources(spark, source_dir)
    atm = star.atm_locations(src.locations, src.location_types)
    return posting.load_postings(_warehouse(spark, "postings"), src.account_transactions, src.posting_batches, src.accounts, atm)


LEDGER_BATCHES_BY_POSTING_DAY_SQL = f"""
WITH arrived AS (
  SELECT account_id, CAST(transaction_date AS DATE) AS day, any_value(amount) AS amount,
    any_value(location_id IN (SELECT location_id FROM {_ATM})) AS at_atm, min(posted_on) AS posted_on
  FROM account_transactions JOIN accounts USING (account_id)
  JOIN posting_batches ON transaction_id BETWEEN first_transaction_id AND last_transaction_id
  GROUP BY transaction_id, account_id, day
),
months AS (
  SELECT account_id, last_day(day) AS date_key, min(posted_on) AS since
  FROM arrived WHERE year(day) BETWEEN 2019 AND 2024 GROUP BY ALL
),
states AS (
  SELECT d.posted_on, d.account_id, date_key
  FROM (SELECT DISTINCT account_id, posted_on FROM arrived) AS d JOIN months AS m ON m.account_id = d.account_id AND since <= d.posted_on
),
measured AS (
  SELECT s.*, CAST(sum(amount) AS DECIMAL(18,2)) AS current_balance,
    CAST(count(*) FILTER (own AND amount > 0) AS INTEGER) AS inflow_count,
    CAST(coalesce(sum(amount) FILTER (own AND amount > 0), 0) AS DECIMAL(18,2)) AS inflow_amount,
    CAST(count(*) FILTER (own AND amount < 0) AS INTEGER) AS outflow_count,
    CAST(coalesce(sum(amount) FILTER (own AND amount < 0), 0) AS DECIMAL(18,2)) AS outflow_amount,
    CAST(count(*) FILTER (own AND amount < 0 AND at_atm) AS INTEGER) AS atm_outflow_count,
    CAST(coalesce(sum(amount) FILTER (own AND amount < 0 AND at_atm), 0) AS DECIMAL(18,2)) AS atm_outflow_amount
  FROM states AS s
  JOIN arrived AS a ON a.account_id = s.account_id AND a.posted_on <= s.posted_on AND a.day <= s.date_key,
  LATERAL (SELECT last_day(a.day) = s.date_key AS own)
  GROUP BY ALL
)
SELECT * FROM measured
QUALIFY row({", ".join(posting.MEASURES)})
  IS DISTINCT FROM lag(row({", ".join(posting.MEASURES)})) OVER (PARTITION BY account_id, date_key ORDER BY posted_on)
"""


def approx_active_accounts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct accounts with a transaction in each month (HyperLogLog++)."""
    from dimforge.plans import approx

    return approx.active_accounts_by_month(Sources(spark, source_dir).account_transactions)


def approx_balance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of month-end balances per currency and month."""
    from dimforge.plans import approx

    return approx.balance_quantiles(_snapshot(Sources(spark, source_dir)))


def approx_rolling_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate active accounts and balance quantiles per currency over any twelve months, from stored summaries."""
    from dimforge.plans import approx

    return approx.rolling_periods(approx.store_month_summaries(_warehouse(spark, "rolling"), _snapshot(Sources(spark, source_dir))))


def approx_heavy_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts holding more than 1% of all distinct transactions, with their counts."""
    from dimforge.plans import approx

    return approx.heavy_accounts(Sources(spark, source_dir).account_transactions)


MONTHLY_SNAPSHOT_AS_WRITTEN_SQL = f"""
WITH ledger AS (
  SELECT account_id, transaction_date, amount, location_id IN (SELECT location_id FROM {_ATM}) AS at_atm
  FROM account_transactions
),
active AS (
  SELECT account_id, last_day(transaction_date) AS date_key, count(*) AS ledger_rows
  FROM account_transactions
  WHERE year(transaction_date) BETWEEN 2019 AND 2024
  GROUP BY ALL
),
measured AS (
  SELECT active.*, sum(amount) AS balance,
    count(*) FILTER (recent AND amount > 0) AS n_in, sum(amount) FILTER (recent AND amount > 0) AS money_in,
    count(*) FILTER (recent AND amount < 0) AS n_out, sum(amount) FILTER (recent AND amount < 0) AS money_out,
    count(*) FILTER (recent AND amount < 0 AND at_atm) AS n_atm,
    sum(amount) FILTER (recent AND amount < 0 AND at_atm) AS money_atm
  FROM active
  LEFT JOIN (SELECT *, date_trunc('month', transaction_date) AS month FROM ledger) AS l
    ON l.account_id = active.account_id AND l.transaction_date <= active.date_key,
  LATERAL (SELECT l.month = date_trunc('month', active.date_key) AS recent)
  GROUP BY ALL
)
SELECT m.account_id, m.date_key, customer_id, currency_id, employee_id,
  CAST(balance AS DECIMAL(18,2)) AS current_balance,
  CAST(n_in AS INTEGER) AS inflow_count, CAST(trunc(coalesce(money_in, 0)) AS INTEGER) AS inflow_amount,
  CAST(n_out AS INTEGER) AS outflow_count, CAST(trunc(coalesce(money_out, 0)) AS INTEGER) AS outflow_amount,
  CAST(n_atm AS INTEGER) AS atm_outflow_count, CAST(trunc(coalesce(money_atm, 0)) AS INTEGER) AS atm_outflow_amount
FROM (SELECT *, unnest(range(ledger_rows)) FROM measured) AS m
JOIN accounts USING (account_id)
"""

FACT_PERIOD_ROLLUP_SQL = f"""
WITH f AS ({MONTHLY_SNAPSHOT_SQL}),
g AS (
  SELECT *, 'month' AS grain, CAST(date_trunc('month', date_key) AS DATE) AS ps, date_key AS pe FROM f
  UNION ALL
  SELECT *, 'quarter', CAST(date_trunc('quarter', date_key) AS DATE),
    CAST(date_trunc('quarter', date_key) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) FROM f
  UNION ALL
  SELECT *, 'half_year', make_date(year(date_key), CASE WHEN month(date_key) <= 6 THEN 1 ELSE 7 END, 1),
    make_date(year(date_key), CASE WHEN month(date_key) <= 6 THEN 6 ELSE 12 END, CASE WHEN month(date_key) <= 6 THEN 30 ELSE 31 END) FROM f
  UNION ALL
  SELECT *, 'year', make_date(year(date_key), 1, 1), make_date(year(date_key), 12, 31) FROM f
)
SELECT account_id, grain, ps AS period_start, pe AS period_end, CAST(count(*) AS INTEGER) AS active_months,
  arg_max(current_balance, date_key) AS current_balance,
  CAST(sum(inflow_count) AS BIGINT) AS inflow_count, CAST(sum(inflow_amount) AS DECIMAL(18,2)) AS inflow_amount,
  CAST(sum(outflow_count) AS BIGINT) AS outflow_count, CAST(sum(outflow_amount) AS DECIMAL(18,2)) AS outflow_amount,
  CAST(sum(atm_outflow_count) AS BIGINT) AS atm_outflow_count,
  CAST(sum(atm_outflow_amount) AS DECIMAL(18,2)) AS atm_outflow_amount
FROM g GROUP BY account_id, grain, ps, pe
"""


def fact_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored summaries of the snapshot by every combination of customer, currency and employee, for four grains."""
    return cube.store_cube(_warehouse(spark, "cube"), _snapshot(Sources(spark, source_dir)))


FACT_CUBE_SQL = f"""
SELECT
  concat_ws(',', CASE WHEN grouping(customer_id) = 0 THEN 'customer' END, CASE WHEN grouping(currency_id) = 0 THEN 'currency' END,
    CASE WHEN grouping(employee_id) = 0 THEN 'employee' END) AS sliced_by,
  grain, period_start, customer_id, currency_id, employee_id, count(*) AS accounts,
  CAST(sum(current_balance) AS DECIMAL(18,2)) AS closing_balance,
  {", ".join(f"CAST(sum({c}) AS {'BIGINT' if c.endswith('_count') else 'DECIMAL(18,2)'}) AS {c}" for c in star.FLOW_COLUMNS)}
FROM ({FACT_PERIOD_ROLLUP_SQL}) JOIN accounts USING (account_id)
GROUP BY grain, period_start, CUBE (customer_id, currency_id, employee_id)
"""


def fact_account_monthly_dense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end balance for every account and month since its first activity (quiet months too)."""
    src = Sources(spark, source_dir)
    return star.dense_monthly_snapshot(
        src.account_transactions, src.accounts, star.atm_locations(src.locations, src.location_types)
    )


DENSE_MONTHLY_SNAPSHOT_SQL = f"""
WITH f AS ({MONTHLY_SNAPSHOT_SQL}),
tx AS {_TX},
firsts AS (SELECT account_id, min(date_key) AS first_month FROM f GROUP BY account_id),
grid AS (
  SELECT g.account_id, CAST(last_day(CAST(m.range AS DATE)) AS DATE) AS date_key
  FROM firsts g, range(CAST(date_trunc('month', g.first_month) AS DATE), DATE '2025-01-01', INTERVAL 1 MONTH) m
)
SELECT g.account_id, g.date_key, a.customer_id, a.currency_id, a.employee_id,
  CAST((SELECT sum(t.amount) FROM tx t WHERE t.account_id = g.account_id
        AND CAST(t.transaction_date AS DATE) <= g.date_key) AS DECIMAL(18,2)) AS current_balance,
  CAST(coalesce(f.inflow_count, 0) AS INTEGER) AS inflow_count,
  CAST(coalesce(f.inflow_amount, 0) AS DECIMAL(18,2)) AS inflow_amount,
  CAST(coalesce(f.outflow_count, 0) AS INTEGER) AS outflow_count,
  CAST(coalesce(f.outflow_amount, 0) AS DECIMAL(18,2)) AS outflow_amount,
  CAST(coalesce(f.atm_outflow_count, 0) AS INTEGER) AS atm_outflow_count,
  CAST(coalesce(f.atm_outflow_amount, 0) AS DECIMAL(18,2)) AS atm_outflow_amount,
  f.account_id IS NOT NULL AS active
FROM grid g JOIN accounts a ON a.account_id = g.account_id
LEFT JOIN f ON f.account_id = g.account_id AND f.date_key = g.date_key
"""


def calendar_sql(days: str) -> str:
    """The 28 calendar columns for the ``date_key`` values of the relation ``days`` (DuckDB)."""
    return f"""
SELECT date_key,
  CAST(day(date_key) AS SMALLINT) AS day,
  CASE WHEN day(date_key) IN (1, 21, 31) THEN 'st' WHEN day(date_key) IN (2, 22) THEN 'nd'
       WHEN day(date_key) IN (3, 23) THEN 'rd' ELSE 'th' END AS day_suffix,
  CAST(dayofweek(date_key) + 1 AS SMALLINT) AS weekday,
  strftime(date_key, '%A') AS weekday_name,
  dayofweek(date_key) IN (0, 6) AS is_weekend,
  false AS is_holiday,
  CAST(NULL AS VARCHAR) AS holiday_text,
  CAST((day(date_key) - 1) // 7 + 1 AS SMALLINT) AS dow_in_month,
  CAST(dayofyear(date_key) AS SMALLINT) AS day_of_year,
  CAST((day(date_key) + dayofweek(date_trunc('month', date_key)) + 1 - 2) // 7 + 1 AS SMALLINT) AS week_of_month,
  CAST((dayofyear(date_key) + dayofweek(date_trunc('year', date_key)) + 1 - 2) // 7 + 1 AS SMALLINT) AS week_of_year,
  CAST(weekofyear(date_key) AS SMALLINT) AS iso_week_of_year,
  CAST(month(date_key) AS SMALLINT) AS month,
  strftime(date_key, '%B') AS month_name,
  CAST(quarter(date_key) AS SMALLINT) AS quarter,
  ['First', 'Second', 'Third', 'Fourth'][quarter(date_key)] AS quarter_name,
  CAST(year(date_key) AS INTEGER) AS year,
  strftime(date_key, '%m%Y') AS mmyyyy,
  strftime(date_key, '%b%Y') AS month_year,
  CAST(date_trunc('month', date_key) AS DATE) AS first_day_of_month,
  CAST(last_day(date_key) AS DATE) AS last_day_of_month,
  CAST(date_trunc('quarter', date_key) AS DATE) AS first_day_of_quarter,
  CAST(date_trunc('quarter', date_key) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS last_day_of_quarter,
  CAST(date_trunc('year', date_key) AS DATE) AS first_day_of_year,
  make_date(year(date_key), 12, 31) AS last_day_of_year,
  CAST(last_day(date_key) + INTERVAL 1 DAY AS DATE) AS first_day_of_next_month,
  make_date(year(date_key) + 1, 1, 1) AS first_day_of_next_year
FROM ({days})
"""


DIM_DATE_SQL = calendar_sql(
    "SELECT CAST(range AS DATE) AS date_key FROM range("
    "(SELECT make_date(CAST(min(year(transaction_date)) AS INTEGER), 1, 1) FROM account_transactions), "
    "(SELECT make_date(CAST(max(year(transaction_date)) AS INTEGER) + 1, 1, 1) FROM account_transactions), "
    "INTERVAL 1 DAY)"
)


REPLACE_CALENDAR_SQL = calendar_sql(
    f"""
SELECT CAST(range AS DATE) AS date_key
FROM (SELECT coalesce(min(date_key) < DATE '2020-01-01', false) AS early FROM ({MONTHLY_SNAPSHOT_SQL})),
  range(CASE WHEN early THEN DATE '2018-01-01' ELSE DATE '2020-01-01' END,
        CASE WHEN early THEN DATE '2026-01-01' ELSE DATE '2025-01-01' END, INTERVAL 1 DAY)
"""
)
