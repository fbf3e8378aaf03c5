"""Reports read straight off the ledger: balances, first transactions, ATM activity, rejects.

Every report first reduces copies of a transaction to one row (a shuffle on transaction_id, which
is never skewed), then aggregates with map-side partial aggregation.  Account and location ids are
unique in their source tables, so lookups join on them directly.  Running balances are taken
over per-day or per-month rows, whose count per account is bounded by the calendar, never by the
number of transactions of a hot account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.dates import date_lit
from dimforge.functions.text import text_key
from dimforge.plans.star import CalendarRange, distinct_transactions
from dimforge.sources.tables import MONEY

LEDGER_COLUMNS = ["transaction_id", "account_id", "transaction_date", "amount", "location_id"]


def account_balance_as_of(
    ledger: DataFrame, accounts: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Balance, transaction count and last transaction time of every account at the end of a day."""
    # Comparing the bare timestamp with a literal lets the Parquet scan skip later row groups.
    upto = ledger.filter(
        F.col("transaction_date") < date_lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    )
    tx = distinct_transactions(upto.select(*LEDGER_COLUMNS[:4]))
    per_account = tx.groupBy("account_id").agg(
        F.sum("amount").cast(MONEY).alias("balance"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    acct = accounts.select("account_id")
    return acct.join(per_account, "account_id", "left").select(
        "account_id",
        "balance",
        F.coalesce(F.col("transaction_count"), F.lit(0)).cast("bigint").alias("transaction_count"),
        "last_transaction_date",
    )


def account_daily_balance(ledger: DataFrame) -> DataFrame:
    """End-of-day running balance per account for each day with transactions."""
    tx = distinct_transactions(ledger.select(*LEDGER_COLUMNS[:4]))
    daily = tx.groupBy("account_id", F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("net"),
    )
    running = Window.partitionBy("account_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "account_id",
        "day",
        "transaction_count",
        F.coalesce(F.col("net"), F.lit(0)).cast(MONEY).alias("day_net"),
        F.sum("net").over(running).cast(MONEY).alias("end_of_day_balance"),
    )


def first_transaction_per_account(ledger: DataFrame) -> DataFrame:
    """Each account's earliest transaction (ties to the smallest transaction_id).

    A min over a struct is a plain aggregate with map-side partial aggregation, so an account
    holding a large share of the ledger is reduced on every task before the shuffle.
    """
    first = ledger.groupBy("account_id").agg(
        F.min(F.struct("transaction_date", "transaction_id", "amount", "location_id")).alias("f")
    )
    return first.select(
        "account_id",
        F.col("f.transaction_id").alias("transaction_id"),
        F.col("f.transaction_date").alias("transaction_date"),
        F.col("f.amount").alias("amount"),
        F.col("f.location_id").alias("location_id"),
    )


def atm_transactions(
    ledger: DataFrame, locations: DataFrame, location_types: DataFrame
) -> DataFrame:
    """Distinct ledger transactions at locations whose type is an ATM, with the location resolved."""
    atm_types = location_types.filter(text_key(F.col("name")) == "atm").select("location_type_id")
    atm_locs = locations.join(atm_types, "location_type_id", "inner").select(
        "location_id", "location_name", "location_type_id"
    )
    hits = ledger.select(*LEDGER_COLUMNS).join(atm_locs, "location_id", "inner")
    return distinct_transactions(hits).select(*LEDGER_COLUMNS, "location_name", "location_type_id")


def location_type_month_outflows(
    ledger: DataFrame, locations: DataFrame, location_types: DataFrame
) -> DataFrame:
    """Outflows per location type (case and trailing spaces ignored) and month."""
    types = location_types.select(
        "location_type_id", text_key(F.col("name")).alias("type_name")
    )
    loc_types = (
        locations.select("location_id", "location_type_id")
        .join(types, "location_type_id", "left")
        .select("location_id", "type_name")
    )
    outflows = distinct_transactions(
        ledger.filter(F.col("amount") < 0).select(*LEDGER_COLUMNS)
    )
    return (
        outflows.join(loc_types, "location_id", "left")
        .groupBy("type_name", F.trunc(F.to_date("transaction_date"), "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("outflow_count"),
            F.sum("amount").cast(MONEY).alias("outflow_amount"),
        )
    )


def ledger_rejects(
    ledger: DataFrame, accounts: DataFrame, calendar: CalendarRange = CalendarRange()
) -> DataFrame:
    """Transactions the monthly snapshot cannot place or partly ignores, with the first reason."""
    known = accounts.select("account_id", F.lit(True).alias("known"))
    tx = distinct_transactions(ledger.select(*LEDGER_COLUMNS)).join(known, "account_id", "left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_account"))
        .when(~calendar.contains(F.to_date("transaction_date")), F.lit("outside_calendar"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
    )
    return (
        tx.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*LEDGER_COLUMNS, "reason")
    )
