"""Bank star schema: calendar, the four keyed dimensions and the monthly account snapshot fact.

The snapshot's measures are computed in one pass over the ledger: one partial+final aggregate per
(account, month) and one running-sum window over the (much smaller) monthly rows.  Nothing is
evaluated per transaction against the whole ledger, and no nested-loop join is needed.

Keys the sources guarantee unique (``accounts.account_id``, ``locations.location_id``,
``location_types.location_type_id``) are joined on directly, without a de-duplicating shuffle;
the load's primary-key check verifies the guarantee before anything is published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.dates import calendar_columns, date_lit
from dimforge.functions.text import text_key
from dimforge.operators.ordering import repeat_rows, with_index
from dimforge.sources.tables import MONEY

MONEY_WIDE = T.DecimalType(28, 2)  # running and monthly nets before they are cast back to money

# Default warehouse calendar: the bank's activity years.
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)

FLOW_COLUMNS = [
    "inflow_count", "inflow_amount", "outflow_count", "outflow_amount",
    "atm_outflow_count", "atm_outflow_amount",
]
FACT_COLUMNS = [
    "account_id", "date_key", "customer_id", "currency_id", "employee_id", "current_balance",
    *FLOW_COLUMNS,
]

# Text-key form of the location type name that marks an ATM.
ATM_TYPE_KEY = "atm"


@dataclass(frozen=True)
class CalendarRange:
    """A contiguous calendar, both ends included."""

    start: dt.date = CALENDAR_START
    end: dt.date = CALENDAR_END

    def contains(self, day: Column) -> Column:
        return day.between(date_lit(self.start), date_lit(self.end))


# --------------------------------------------------------------------------- calendar


def date_dimension(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` with the 28 calendar columns.

    ``holidays`` is an optional ``(date, text)`` DataFrame; listed days get ``is_holiday`` true.
    """
    n_days = (end - start).days + 1
    days = spark.range(0, max(n_days, 0)).select(
        F.date_add(date_lit(start), F.col("id").cast("int")).alias("date_key")
    )
    return calendar_rows(days, holidays)


def calendar_rows(days: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Expand a DataFrame of ``date_key`` values into calendar rows."""
    cols = calendar_columns(F.col("date_key"))
    if holidays is not None:
        hol = holidays.select(
            F.col(holidays.columns[0]).cast("date").alias("date_key"),
            F.col(holidays.columns[1]).cast("string").alias("holiday_text"),
        ).dropDuplicates(["date_key"])
        days = days.join(hol, "date_key", "left")
    else:
        days = days.withColumn("holiday_text", F.lit(None).cast("string"))
    out = days.withColumns(cols).withColumn("is_holiday", F.col("holiday_text").isNotNull())
    order = [
        "date_key", "day", "day_suffix", "weekday", "weekday_name", "is_weekend", "is_holiday",
        "holiday_text", "dow_in_month", "day_of_year", "week_of_month", "week_of_year",
        "iso_week_of_year", "month", "month_name", "quarter", "quarter_name", "year", "mmyyyy",
        "month_year", "first_day_of_month", "last_day_of_month", "first_day_of_quarter",
        "last_day_of_quarter", "first_day_of_year", "last_day_of_year", "first_day_of_next_month",
        "first_day_of_next_year",
    ]
    return out.select(*order)


def ledger_year_range(ledger: DataFrame) -> tuple[dt.date, dt.date] | None:
    """January 1 of the first and December 31 of the last year in the ledger (one tiny aggregate)."""
    # Plain min/max of the column: Parquet footers can answer it without reading the rows.
    row = ledger.agg(
        F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return None
    return dt.date(row["lo"].year, 1, 1), dt.date(row["hi"].year, 12, 31)


# --------------------------------------------------------------------------- dimensions


def _keyed(df: DataFrame, key: str, order: list[str], start: int | Column = 1) -> DataFrame:
    indexed = with_index(df, order, key, start)
    return indexed.select(key, *[c for c in df.columns])


def dim_currency(currencies: DataFrame, start: int | Column = 1) -> DataFrame:
    """Currency dimension: distinct source rows keyed 1..n in currency_id (then column) order."""
    src = currencies.select("currency_id", "code", "name", "short_name", "country_name").distinct()
    return _keyed(src, "currency_key", src.columns, start)


def _city_attributes(cities: DataFrame) -> DataFrame:
    return (
        cities.select(
            "city_id",
            F.col("name").alias("city_name"),
            F.col("region_name").alias("region"),
            "population",
        )
    )


def dim_customer(customers: DataFrame, cities: DataFrame, start: int | Column = 1) -> DataFrame:
    """Customer dimension: distinct customers left-joined to their city, keyed in id order."""
    cols = [
        "customer_id", "first_name", "last_name", "gender", "national_id_number",
        "date_of_birth", "region_name", "phone_number", "is_active",
    ]
    src = customers.select(*cols, "city_id").distinct()
    joined = src.join(_city_attributes(cities), "city_id", "left")
    out = _keyed(
        joined.select(*cols, "city_name", "region", "population", "city_id"),
        "customer_key",
        [*cols, "city_id"],
        start,
    )
    return out.drop("city_id")


def dim_employee(employees: DataFrame, cities: DataFrame, start: int | Column = 1) -> DataFrame:
    """Employee dimension: employees inner-joined to their city, keyed in id order."""
    cols = [
        "employee_id", "first_name", "last_name", "national_id_number", "job_title",
        "date_of_birth", "marital_status", "gender", "hire_date",
    ]
    src = employees.select(*cols, "city_id").distinct()
    joined = src.join(_city_attributes(cities), "city_id", "inner")
    out = _keyed(
        joined.select(*cols, "city_name", "region", "population", "city_id"),
        "employee_key",
        [*cols, "city_id"],
        start,
    )
    return out.drop("city_id")


def dim_account(accounts: DataFrame, start: int | Column = 1) -> DataFrame:
    """Account dimension: account id, number and allowed overdraft, keyed in id order."""
    src = accounts.select(
        "account_id", "account_number", "allowed_overdraft", "customer_id", "currency_id",
        "employee_id",
    ).distinct()
    out = _keyed(src, "account_key", src.columns, start)
    return out.select("account_key", "account_id", "account_number", "allowed_overdraft")


# --------------------------------------------------------------------------- ledger preparation


def atm_locations(locations: DataFrame, location_types: DataFrame) -> DataFrame:
    """Ids of locations whose type name is 'ATM' ignoring case and trailing spaces."""
    atm_types = location_types.filter(text_key(F.col("name")) == ATM_TYPE_KEY).select(
        "location_type_id"
    )
    return locations.join(atm_types, "location_type_id", "inner").select(
        "location_id"
    )


def distinct_transactions(ledger: DataFrame) -> DataFrame:
    """One row per transaction_id (stored copies of a transaction are identical)."""
    return ledger.dropDuplicates(["transaction_id"])


def with_atm_flag(ledger: DataFrame, atm: DataFrame) -> DataFrame:
    flags = atm.select("location_id", F.lit(True).alias("is_atm"))
    return ledger.join(flags, "location_id", "left").withColumn(
        "is_atm", F.coalesce(F.col("is_atm"), F.lit(False))
    )


def _money_sum(c: Column) -> Column:
    return F.sum(c).cast(MONEY)


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


# --------------------------------------------------------------------------- monthly snapshot


MONTHLY_AGGREGATE_COLUMNS = ["account_id", "date_key", "net", "calendar_rows", *FLOW_COLUMNS]


def monthly_aggregates(
    transactions: DataFrame, atm: DataFrame, calendar: CalendarRange = CalendarRange(), by: tuple[str, ...] = ()
) -> DataFrame:
    """Per account and month: net amount, rows on calendar days and the six flow measures.

    ``by`` names more columns of ``transactions`` to keep apart.

    ``transactions`` must hold each transaction once.  Every measure is a sum or a count, so the
    aggregates of disjoint sets of transactions can be merged by adding them (see
    :func:`add_monthly_aggregates`), which is what incremental and streaming loads rely on.
    """
    tx = with_atm_flag(
        transactions.select("account_id", "transaction_date", "amount", "location_id", *by), atm
    )
    day = F.to_date("transaction_date")
    amount = F.col("amount")
    inflow = amount > 0
    outflow = amount < 0
    atm_out = outflow & F.col("is_atm")
    return tx.groupBy("account_id", F.last_day(day).alias("date_key"), *by).agg(
        F.sum(amount).cast(MONEY_WIDE).alias("net"),
        F.count_if(calendar.contains(day)).alias("calendar_rows"),
        F.count_if(inflow).cast("int").alias("inflow_count"),
        _zero_sum(F.when(inflow, amount)).alias("inflow_amount"),
        F.count_if(outflow).cast("int").alias("outflow_count"),
        _zero_sum(F.when(outflow, amount)).alias("outflow_amount"),
        F.count_if(atm_out).cast("int").alias("atm_outflow_count"),
        _zero_sum(F.when(atm_out, amount)).alias("atm_outflow_amount"),
    )


def add_monthly_aggregates(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two monthly aggregate tables by adding their measures per (account, month)."""
    both = a.select(*MONTHLY_AGGREGATE_COLUMNS).unionByName(b.select(*MONTHLY_AGGREGATE_COLUMNS))
    return both.groupBy("account_id", "date_key").agg(
        F.sum("net").cast(MONEY_WIDE).alias("net"),
        F.sum("calendar_rows").alias("calendar_rows"),
        *[
            (F.sum(c).cast("int") if c.endswith("_count") else F.sum(c).cast(MONEY)).alias(c)
            for c in FLOW_COLUMNS
        ],
    )


def snapshot_from_aggregates(monthly: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact rows from monthly aggregates: known accounts, running balance, calendar months only.

    The running sum is taken over one row per account and month, so its window is bounded by the
    number of months, however many transactions a hot account has.
    """
    acct = accounts.select("account_id", "customer_id", "currency_id", "employee_id")
    running = Window.partitionBy("account_id").orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        monthly.join(acct, "account_id", "inner")
        .withColumn("current_balance", F.sum("net").over(running).cast(MONEY))
        .filter(F.col("calendar_rows") > 0)
        .select(*FACT_COLUMNS)
    )


def monthly_snapshot(
    ledger: DataFrame,
    accounts: DataFrame,
    atm: DataFrame,
    calendar: CalendarRange = CalendarRange(),
) -> DataFrame:
    """Monthly account snapshot: month-end balance and six flow measures per account and month.

    One row per known account and month holding a transaction on a calendar day.  The balance
    includes every earlier day, also days before the calendar.  Copies of a transaction count once.
    """
    tx = distinct_transactions(
        ledger.select("transaction_id", "account_id", "transaction_date", "amount", "location_id")
    )
    return snapshot_from_aggregates(monthly_aggregates(tx, atm, calendar), accounts)


def _partitions(df: DataFrame) -> int:
    """Partitions for a shuffle whose tasks need far more memory than they read, so none are merged."""
    return max(200, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def monthly_snapshot_as_written(
    ledger: DataFrame,
    accounts: DataFrame,
    atm: DataFrame,
    calendar: CalendarRange = CalendarRange(),
) -> DataFrame:
    """Legacy-compatible snapshot, for reconciling with figures produced by the older load.

    Every stored ledger row counts (copies too); a month's row repeats once per ledger row on a
    calendar day of that month; the balance and flows compare the transaction time with midnight
    of the month's last day; flow amounts are summed and then truncated to whole numbers.
    """
    tx = with_atm_flag(
        ledger.select("account_id", "transaction_date", "amount", "location_id"), atm
    )
    day = F.to_date("transaction_date")
    # Most account-months hold few rows, so sums before the shuffle would save little and fill the
    # memory of a task. The same partitions serve the months, the balances and the join.
    tx = tx.select(
        "account_id",
        "amount",
        "is_atm",
        F.last_day(day).alias("date_key"),
        (F.col("transaction_date") <= F.last_day(day).cast("timestamp_ntz")).alias("on_time"),
        calendar.contains(day).alias("in_calendar"),
    ).repartition(_partitions(ledger), "account_id")
    amount, on_time = F.col("amount"), F.col("on_time")
    inflow = on_time & (amount > 0)
    outflow = on_time & (amount < 0)
    atm_out = outflow & F.col("is_atm")
    monthly = tx.groupBy("account_id", "date_key").agg(
        F.sum(amount).alias("net"),
        F.sum(F.when(on_time, amount)).alias("net_on_time"),
        F.count_if("in_calendar").alias("copies"),
        F.count_if(inflow).cast("int").alias("inflow_count"),
        F.coalesce(F.sum(F.when(inflow, amount)), F.lit(0)).cast("int").alias("inflow_amount"),
        F.count_if(outflow).cast("int").alias("outflow_count"),
        F.coalesce(F.sum(F.when(outflow, amount)), F.lit(0)).cast("int").alias("outflow_amount"),
        F.count_if(atm_out).cast("int").alias("atm_outflow_count"),
        F.coalesce(F.sum(F.when(atm_out, amount)), F.lit(0)).cast("int").alias("atm_outflow_amount"),
    )
    acct = accounts.select("account_id", "customer_id", "currency_id", "employee_id")
    earlier = Window.partitionBy("account_id").orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev = F.sum("net").over(earlier)
    cur = F.col("net_on_time")
    balance = F.when(prev.isNull() & cur.isNull(), F.lit(None)).otherwise(
        F.coalesce(prev, F.lit(0)) + F.coalesce(cur, F.lit(0))
    )
    rows = (
        monthly.join(acct, "account_id", "inner")
        .withColumn("current_balance", balance.cast(MONEY))
        .filter(F.col("copies") > 0)
        .select(*FACT_COLUMNS, "copies")
    )
    return repeat_rows(rows, "copies").select(*FACT_COLUMNS)


# --------------------------------------------------------------------------- fact views


def fact_slice(
    fact: DataFrame,
    customer_id: int | None = 1,
    currency_id: int | None = 1,
    employee_id: int | None = None,
    account_id: int | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Fact rows equal to every parameter that is set (nulls never match)."""
    cond = F.lit(True)
    for col, value in (
        ("customer_id", customer_id),
        ("currency_id", currency_id),
        ("employee_id", employee_id),
        ("account_id", account_id),
    ):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    if date_from is not None:
        cond = cond & (F.col("date_key") >= date_lit(date_from))
    if date_to is not None:
        cond = cond & (F.col("date_key") <= date_lit(date_to))
    return fact.filter(cond)


def sliced_snapshot(
    ledger: DataFrame,
    accounts: DataFrame,
    atm: DataFrame,
    calendar: CalendarRange = CalendarRange(),
    customer_id: int | None = 1,
    currency_id: int | None = 1,
    employee_id: int | None = None,
    account_id: int | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Fact rows of one slice, computed for the selected accounts only.

    Every snapshot row depends only on its own account's transactions, so the accounts are
    filtered first (the filter reaches the accounts scan) and the ledger is semi-joined to them
    before de-duplication and aggregation: only the slice's transactions are shuffled.
    """
    chosen = accounts
    for col, value in (
        ("customer_id", customer_id),
        ("currency_id", currency_id),
        ("employee_id", employee_id),
        ("account_id", account_id),
    ):
        if value is not None:
            chosen = chosen.filter(F.col(col) == F.lit(value))
    ids = chosen.select("account_id")
    ledger_slice = ledger.join(ids, "account_id", "left_semi")
    fact = monthly_snapshot(ledger_slice, chosen, atm, calendar)
    return fact_slice(fact, None, None, None, None, date_from, date_to)


def _flow_sums(cast_counts: str) -> list[Column]:
    out = []
    for c in FLOW_COLUMNS:
        if c.endswith("_count"):
            out.append(F.sum(c).cast(cast_counts).alias(c))
        else:
            out.append(F.sum(c).cast(MONEY).alias(c))
    return out


def period_rollup(fact: DataFrame, owner: tuple[str, ...] = ()) -> DataFrame:
    """Month, quarter, half-year and year rows per account; flows summed, balance taken from the
    account's latest month in the period (a balance is never summed over time).

    ``owner`` names columns that have one value for each account; they are kept. A period's flows are
    the running totals at its latest month less those at the latest month before it. So all four
    grains come from one pass over each account's months, and rows are never multiplied to be grouped.
    """
    d = F.col("date_key")
    starts = {
        "month": lambda c: F.trunc(c, "month"),
        "quarter": lambda c: F.trunc(c, "quarter"),
        "half_year": lambda c: F.make_date(F.year(c), F.when(F.month(c) <= 6, 1).otherwise(7), F.lit(1)),
        "year": lambda c: F.trunc(c, "year"),
    }
    months = {"month": 1, "quarter": 3, "half_year": 6, "year": 12}
    by_month = Window.partitionBy(*owner, "account_id").orderBy("date_key")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    sums = ["active_months", *FLOW_COLUMNS]
    totals = F.struct(
        F.count(F.lit(1)).over(so_far).alias("active_months"), *(F.sum(c).over(so_far).alias(c) for c in FLOW_COLUMNS)
    )
    # A struct, as it is null only after the last month.
    following = F.lead(F.struct("date_key")).over(by_month)
    rows = fact.select(*owner, "account_id", "date_key", "current_balance", totals.alias("totals"), following.alias("next"))
    last = {g: F.col("next").isNull() | ~start(F.col("next.date_key")).eqNullSafe(start(d)) for g, start in starts.items()}
    rows = rows.select(
        "*", *(F.last(F.when(ends, F.col("totals")), ignorenulls=True).over(before).alias(f"before_{g}") for g, ends in last.items())
    )
    periods = F.array(*[
        F.when(last[g], F.struct(
            F.lit(g).alias("grain"), start(d).alias("period_start"),
            F.last_day(F.add_months(start(d), months[g] - 1)).alias("period_end"), F.col(f"before_{g}").alias("before"),
        ))
        for g, start in starts.items()
    ])
    rows = rows.select(*owner, "account_id", "current_balance", "totals", F.explode(F.array_compact(periods)).alias("p"))
    kind = lambda c: "int" if c == "active_months" else "bigint" if c.endswith("_count") else MONEY
    return rows.select(
        *owner, "account_id", "p.grain", "p.period_start", "p.period_end",
        *(
            (F.col(f"totals.{c}") - F.coalesce(F.col(f"p.before.{c}"), F.lit(0))).cast(kind(c)).alias(c)
            for c in sums
        ),
        F.col("current_balance").cast(MONEY).alias("current_balance"),
    ).select(
        *owner, "account_id", "grain", "period_start", "period_end", "active_months", "current_balance", *FLOW_COLUMNS
    )


def currency_month_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("currency_id", "date_key").agg(
        F.count(F.lit(1)).alias("accounts_active"),
        F.sum("current_balance").cast(MONEY).alias("balance_total"),
        *_flow_sums("bigint"),
    )


def employee_year_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("employee_id", F.year("date_key").alias("year")).agg(
        F.count_distinct("account_id").alias("accounts_active"),
        F.count(F.lit(1)).alias("account_months"),
        *_flow_sums("bigint"),
    )


def customer_quarter_summary(
    ledger: DataFrame,
    accounts: DataFrame,
    atm: DataFrame,
    calendar: CalendarRange = CalendarRange(),
) -> DataFrame:
    """Per customer and quarter: active accounts, summed flows and the quarter-end balance of all
    the customer's accounts (quiet accounts included), from whole-ledger running sums.

    Flows and net amounts both come from one pass over the ledger: one row per account and month.
    """
    tx = distinct_transactions(
        ledger.select("transaction_id", "account_id", "transaction_date", "amount", "location_id")
    )
    active = F.col("calendar_rows") > 0
    months = (
        monthly_aggregates(tx, atm, calendar)
        .join(accounts.select("account_id", "customer_id"), "account_id", "inner")
        .withColumns({c: F.when(active, F.col(c)) for c in FLOW_COLUMNS})
    )
    quarters = months.groupBy(
        "customer_id", F.trunc("date_key", "quarter").alias("quarter_start")
    ).agg(
        F.count_distinct(F.when(active, F.col("account_id"))).alias("accounts_active"),
        F.sum("net").alias("net"),
        *_flow_sums("bigint"),
    )
    # The window holds one row per customer and quarter, independent of the ledger's size.
    running = Window.partitionBy("customer_id").orderBy("quarter_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        quarters.withColumn("quarter_end_balance", F.sum("net").over(running).cast(MONEY))
        .filter(F.col("accounts_active") > 0)
        .select("customer_id", "quarter_start", "accounts_active", "quarter_end_balance", *FLOW_COLUMNS)
    )


def overdraft_breaches(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    acct = accounts.select("account_id", "allowed_overdraft")
    limit = -F.coalesce(F.col("allowed_overdraft"), F.lit(0).cast(MONEY))
    return (
        fact.select("account_id", "date_key", "current_balance")
        .join(acct, "account_id", "inner")
        .filter(F.col("current_balance").isNotNull() & (F.col("current_balance") < limit))
        .select(
            "account_id", "date_key", "current_balance", "allowed_overdraft",
            (limit - F.col("current_balance")).cast(MONEY).alias("shortfall"),
        )
    )


def dense_monthly_snapshot(
    ledger: DataFrame,
    accounts: DataFrame,
    atm: DataFrame,
    calendar: CalendarRange = CalendarRange(),
) -> DataFrame:
    """Month-end rows for every known account and every calendar month from its first active
    month to the calendar's last month; quiet months carry the balance with zero flows.

    The grid has one row per account and month (bounded by the calendar), built by a generator per
    account rather than a join, and the running sum is taken over that grid.
    """
    tx = distinct_transactions(
        ledger.select("transaction_id", "account_id", "transaction_date", "amount", "location_id")
    )
    aggs = monthly_aggregates(tx, atm, calendar)
    acct = accounts.select("account_id", "customer_id", "currency_id", "employee_id")
    known = aggs.join(acct.select("account_id"), "account_id", "left_semi")
    first = (
        known.filter(F.col("calendar_rows") > 0)
        .groupBy("account_id")
        .agg(F.min("date_key").alias("first_month"))
    )
    last_month = F.trunc(date_lit(calendar.end), "month")
    grid = first.select(
        "account_id",
        F.explode(
            F.sequence(F.trunc("first_month", "month"), last_month, F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start"),
    ).select("account_id", F.last_day("month_start").alias("date_key"), F.lit(True).alias("in_grid"))
    rows = grid.join(known, ["account_id", "date_key"], "full_outer").join(
        first.select("account_id"), "account_id", "left_semi"
    )
    running = Window.partitionBy("account_id").orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = rows.withColumn("current_balance", F.sum("net").over(running).cast(MONEY)).filter(
        F.col("in_grid")
    )
    flows = {
        c: F.coalesce(F.col(c), F.lit(0).cast("int" if c.endswith("_count") else MONEY))
        for c in FLOW_COLUMNS
    }
    return (
        out.withColumns(flows)
        .withColumn("active", F.coalesce(F.col("calendar_rows") > 0, F.lit(False)))
        .join(acct, "account_id", "inner")
        .select(*FACT_COLUMNS, "active")
    )
