"""Approximate ledger statistics with bounded error, computed with mergeable sketches.

Sketches are built per task and merged, so their memory is fixed however large a group is:
HyperLogLog++ for distinct accounts and Greenwald-Khanna summaries for balance quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.dates import date_lit
from dimforge.plans.star import CalendarRange, distinct_transactions
from dimforge.session import checkpoint_dir
from dimforge.sources.tables import MONEY
from dimforge.sources.warehouse import Warehouse

# Relative standard deviation of the distinct-count sketch: 2^17 registers, so collisions among
# the few accounts of a quiet month stay rare and every month lands well inside a 5% bound.
DISTINCT_RSD = 0.004
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Sketches that are stored and merged later: distinct counts within about 1 / sqrt(2 ** LOG_ENTRIES),
# exact below that many accounts, and ranks within about 1 / 300.
LOG_ENTRIES, RANK_ITEMS = 15, 1000
MONTH_SUMMARIES = "fact/balance_sketches"


def active_accounts_by_month(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct accounts with a transaction in each month."""
    return ledger.groupBy(
        F.trunc(F.to_date("transaction_date"), "month").alias("month_start")
    ).agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts"))


def balance_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of month-end balances per currency and month.

    Each result is one of the group's balances (never an interpolation), within the sketch's
    rank error of the exact rank.
    """
    q = F.percentile_approx("current_balance", [0.5, 0.9], accuracy)
    return (
        fact.filter(F.col("current_balance").isNotNull())
        .groupBy("currency_id", "date_key")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "currency_id", "date_key", "n",
            F.col("q")[0].cast(MONEY).alias("p50"),
            F.col("q")[1].cast(MONEY).alias("p90"),
        )
    )


def heavy_accounts(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding more than ``share`` of all distinct transactions, with their counts.

    Per-account counts are an aggregate with map-side combining, so even an account holding a
    third of the ledger is counted on every task before the shuffle; the counts are exact, which
    is within any error bound.
    """
    checkpoint_dir(ledger.sparkSession)
    per_account = (
        distinct_transactions(ledger.select("transaction_id", "account_id"))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("c"))
        .checkpoint()  # one small row per account, read for the total and for the result
    )
    total = per_account.agg(F.sum("c")).first()[0] or 0
    return per_account.filter(F.col("c") > F.lit(total * share)).select(
        "account_id", F.col("c").cast("double").alias("approx_count")
    )


def month_summaries(fact: DataFrame) -> DataFrame:
    """One row for each currency and month that holds sketches of its accounts and of their balances."""
    cents = (F.col("current_balance") * 100).cast("bigint")
    return fact.groupBy("currency_id", "date_key").agg(
        F.theta_sketch_agg("account_id", LOG_ENTRIES).alias("accounts"),
        F.count("current_balance").alias("n"),
        F.kll_sketch_agg_bigint(cents, RANK_ITEMS).alias("balances"),
    )


def rolling_periods(summaries: DataFrame, months: int = 12, calendar: CalendarRange = CalendarRange()) -> DataFrame:
    """Active accounts and balance quantiles over the ``months`` up to each month end, from summaries alone.

    Returns currency_id, date_key, approx_accounts, n (exact), p50 and p90, which are balances of the
    period and never interpolated. An account that is active in several months counts once.
    """
    ends = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda m: F.last_day(F.add_months("date_key", m)))
    merged = (
        summaries.withColumn("date_key", F.explode(ends)).filter(F.col("date_key") <= date_lit(calendar.end))
        .groupBy("currency_id", "date_key")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("accounts", LOG_ENTRIES)).cast("double").alias("approx_accounts"),
            F.sum("n").alias("n"), F.kll_merge_agg_bigint(F.when(F.col("n") > 0, F.col("balances")), RANK_ITEMS).alias("balances"),
        )
    )
    at = lambda rank: F.when(F.col("n") > 0, (F.kll_sketch_get_quantile_bigint("balances", F.lit(rank)).cast("decimal(20,0)") / 100).cast(MONEY))
    return merged.select("currency_id", "date_key", "approx_accounts", "n", at(0.5).alias("p50"), at(0.9).alias("p90"))


def store_month_summaries(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Publish the summaries and return them as they are stored."""
    return warehouse.publish({MONTH_SUMMARIES: month_summaries(fact)})[MONTH_SUMMARIES]
