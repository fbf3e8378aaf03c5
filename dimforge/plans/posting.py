"""The monthly account snapshot over daily posting batches, and a log of what each day changed.

A posting batch names a range of transaction ids. Ranges overlap, are sent again and leave gaps, so a
transaction arrives on the earliest day of the batches that cover it. The log has two time axes, the
day of posting and the month of the transaction: a back-dated amount restates its own month and the
balance of every later month the account has.

No snapshot is computed day by day. An account's balance at a month's end is all that has arrived for
it, less what has arrived for later months. Each posting day of an account looks only at the months
from the earliest one it adds to, so the work follows the log, not days times months.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.ordering import with_next
from dimforge.plans import star
from dimforge.session import checkpoint_dir
from dimforge.sources.tables import MONEY
from dimforge.sources.warehouse import Warehouse

MEASURES = ["current_balance", *star.FLOW_COLUMNS]
#: Rows added by accounts and days that one task works on.
_TASK_ROWS = 100_000
LOG_TABLE, SNAPSHOT_TABLE = "integration/posting_log", "fact/account_monthly"


def earliest_cover(ranges: DataFrame) -> DataFrame:
    """Disjoint id ranges with the earliest day of all ranges that cover them: low, high, posted_on.

    ``ranges`` has the same columns, ``high`` excluded. Each range is cut into the few aligned blocks
    of 1, 2, 4, ... ids that make it up, and the earliest day is kept for each block. A border lies in one block of
    each size, so it meets all ranges around it by equality and no two ranges are compared.
    """
    ranges = ranges.filter("low < high").select("low", "high", "posted_on")
    longest = ranges.agg(F.max(F.col("high") - F.col("low"))).first()[0] or 1
    sizes = F.explode(F.sequence(F.lit(0), F.lit(longest.bit_length() - 1))).alias("size")
    inner = ranges.select("*", sizes).selectExpr("posted_on", "size", "-shiftright(-low, size) as first", "shiftright(high, size) as stop")
    ends = F.array(F.when(F.col("first") % 2 != 0, F.col("first")), F.when(F.col("stop") % 2 != 0, F.col("stop") - 1))
    blocks = inner.filter("first < stop").select("posted_on", "size", F.explode(ends).alias("block")).filter("block is not null")
    earliest = blocks.groupBy("size", "block").agg(F.min("posted_on").alias("posted_on"))
    borders = ranges.select(F.explode(F.array("low", "high")).alias("low")).distinct()
    covered = (
        borders.select("low", sizes).withColumn("block", F.expr("shiftright(low, size)"))
        .join(earliest, ["size", "block"], "left").groupBy("low").agg(F.min("posted_on").alias("posted_on"))
    )
    return with_next(covered, [], ["low"], "low", "high").filter("posted_on is not null").select("low", "high", "posted_on")


def arrivals(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Each transaction that a batch covers, once, with ``posted_on``, the day it arrived.

    Transactions and covered ranges meet in blocks of ids as long as the mean range.
    """
    checkpoint_dir(ledger.sparkSession)
    ranges = batches.select(
        F.col("first_transaction_id").alias("low"), (F.col("last_transaction_id") + 1).alias("high"), "posted_on"
    )
    cover = earliest_cover(ranges).checkpoint(eager=True)
    mean = cover.agg(F.avg(F.col("high") - F.col("low"))).first()[0] or 1
    shift = int(mean).bit_length()
    block = lambda c: F.shiftright(c, shift)
    parts = cover.withColumn("block", F.explode(F.sequence(block(F.col("low")), block(F.col("high") - 1))))
    inside = (F.col("transaction_id") >= F.col("low")) & (F.col("transaction_id") < F.col("high"))
    found = ledger.withColumn("block", block(F.col("transaction_id"))).join(parts, "block").filter(inside)
    return found.dropDuplicates(["block", "transaction_id"]).drop("block", "low", "high")


def posting_log(
    arrived: DataFrame, accounts: DataFrame, atm: DataFrame, calendar: star.CalendarRange = star.CalendarRange()
) -> DataFrame:
    """posted_on, account_id, date_key and the measures after that day, where it added or changed a row.

    ``arrived`` has each transaction once, with ``posted_on``. Windows hold an account's days or months,
    which the calendar bounds, however many transactions the account has.
    """
    checkpoint_dir(arrived.sparkSession)
    added = (
        star.monthly_aggregates(arrived, atm, calendar, by=("posted_on",))
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .checkpoint(eager=True)
    )
    # All that follows stays within an account, so states never move. The number of rows bounds a task's memory.
    added = added.repartition(max(1, math.ceil(added.count() / _TASK_ROWS)), "account_id")
    days = added.groupBy("account_id", "posted_on").agg(
        F.min("date_key").alias("from_month"), F.sum("net").alias("day_net"), F.count("net").alias("day_amounts")
    )
    upto = Window.partitionBy("account_id").orderBy("posted_on")
    days = days.withColumns({"all_net": F.sum("day_net").over(upto), "all_amounts": F.sum("day_amounts").over(upto)})
    months = (
        added.groupBy("account_id", "date_key").agg(F.min("posted_on").alias("since"))
        .groupBy("account_id").agg(F.collect_list(F.struct("date_key", "since")).alias("months"))
    )
    restated = F.filter("months", lambda m: (m["date_key"] >= F.col("from_month")) & (m["since"] <= F.col("posted_on")))
    states = days.join(months, "account_id").select(
        "account_id", "posted_on", "all_net", "all_amounts", F.explode(F.transform(restated, lambda m: m["date_key"])).alias("date_key")
    )
    # Each side has a state once. A group keeps an account's rows together, where a join would deal them out anew.
    keys = ["account_id", "posted_on", "date_key"]
    states = states.unionByName(added, allowMissingColumns=True)
    states = states.groupBy(*keys).agg(*[F.max(c).alias(c) for c in states.columns if c not in keys]).filter("all_amounts is not null")

    month = Window.partitionBy("account_id", "date_key").orderBy("posted_on")
    so_far = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(month)
    states = states.withColumns({
        "month_net": so_far("net"), "month_amounts": F.count("net").over(month), "calendar_rows": so_far("calendar_rows"),
        **{c: so_far(c).cast("int" if c.endswith("_count") else MONEY) for c in star.FLOW_COLUMNS},
    })
    later = Window.partitionBy("account_id", "posted_on").orderBy(F.desc("date_key")).rowsBetween(Window.unboundedPreceding, -1)
    less = lambda total, part: F.col(total) - F.coalesce(F.sum(part).over(later), F.lit(0))
    balance = F.when(less("all_amounts", "month_amounts") > 0, F.coalesce(less("all_net", "month_net"), F.lit(0)))
    states = states.withColumn("current_balance", balance.cast(MONEY)).filter("calendar_rows > 0")
    now = F.struct(*MEASURES)
    changed = states.withColumn("before", F.lag(now).over(month)).filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(now))
    return changed.select("posted_on", "account_id", "date_key", *MEASURES)


def latest_snapshot(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """The snapshot after the last posting day: the log's last row of each account and month."""
    last = log.groupBy("account_id", "date_key").agg(F.max_by(F.struct(*MEASURES), "posted_on").alias("last"))
    owners = accounts.select("account_id", "customer_id", "currency_id", "employee_id")
    return last.select("account_id", "date_key", "last.*").join(owners, "account_id").select(*star.FACT_COLUMNS)


def load_postings(
    warehouse: Warehouse, ledger: DataFrame, batches: DataFrame, accounts: DataFrame, atm: DataFrame,
    calendar: star.CalendarRange = star.CalendarRange(),
) -> DataFrame:
    """Store the log and the snapshot it leads to, published together; returns the log."""
    needed = ledger.select("transaction_id", "account_id", "transaction_date", "amount", "location_id")
    written = warehouse.write_version(LOG_TABLE, posting_log(arrivals(needed, batches), accounts, atm, calendar))
    log = warehouse.spark.read.parquet(written[2])
    warehouse.commit_versions([written, warehouse.write_version(SNAPSHOT_TABLE, latest_snapshot(log, accounts))])
    return log
