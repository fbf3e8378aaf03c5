"""Incremental loads driven by cutoff times: a versioned stock item dimension and an order fact.

Each run takes the change window ``(last committed cutoff, target cutoff]`` from the source change
feeds, lands it in staging (rows failing the target declaration go to quarantine), merges it and
publishes, and only then commits the cutoff and completes its lineage record.  Both merges are
idempotent, so a run that stops between publishing and committing is simply repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.dates import OPEN_END, ts_lit
from dimforge.functions.text import stored_length
from dimforge.operators.asof import asof_lookup
from dimforge.operators.ordering import with_index, with_next
from dimforge.plans import star
from dimforge.plans.loads import WAREHOUSE_TABLES
from dimforge.sources.tables import MONEY
from dimforge.sources.warehouse import Warehouse

STOCK_ITEM_TABLE = "dimension/stock_item"
ORDER_TABLE = "fact/order"
CALENDAR_TABLE = "dimension/date"
STOCK_ITEM_STAGING = "integration/stock_item_staging"
ORDER_STAGING = "integration/order_staging"

STOCK_ITEM_COLUMNS = [
    "stock_item_id", "stock_item", "color", "selling_package", "buying_package", "brand", "size",
    "lead_time_days", "quantity_per_outer", "is_chiller_stock", "barcode", "tax_rate",
    "unit_price", "recommended_retail_price", "typical_weight_per_unit", "photo", "valid_from",
    "valid_to",
]
ORDER_FEED_COLUMNS = [
    "order_date_key", "order_id", "backorder_id", "description", "package", "quantity",
    "unit_price", "tax_rate", "total_excluding_tax", "tax_amount", "total_including_tax",
    "city_id", "customer_id", "stock_item_id", "salesperson_id", "picker_id", "last_modified_when",
]
ORDER_FACT_COLUMNS = [
    "order_id", "order_date_key", "backorder_id", "description", "package", "quantity",
    "unit_price", "tax_rate", "total_excluding_tax", "tax_amount", "total_including_tax",
    "stock_item_key", "city_id", "customer_id", "salesperson_id", "picker_id",
    "last_modified_when", "lineage_key",
]

# Target declaration of the stock item staging table: required columns, then text lengths.
STOCK_ITEM_REQUIRED = [
    "stock_item_id", "stock_item", "color", "selling_package", "buying_package", "brand", "size",
    "lead_time_days", "is_chiller_stock", "barcode", "tax_rate", "unit_price",
    "typical_weight_per_unit", "valid_from", "valid_to",
]
STOCK_ITEM_LENGTHS = {
    "stock_item": 100, "color": 20, "selling_package": 50, "buying_package": 50, "brand": 50,
    "size": 20, "barcode": 50,
}
ORDER_REQUIRED = ["order_id", "last_modified_when"]

FRESHNESS_LAG = dt.timedelta(minutes=5)
UNKNOWN_MEMBER_KEY = 0


def run_cutoff(now: dt.datetime) -> dt.datetime:
    """Target cutoff of a run: the UTC clock minus five minutes, truncated to the second."""
    return (now - FRESHNESS_LAG).replace(microsecond=0)


def in_window(col: str, last: dt.datetime | None, target: dt.datetime) -> Column:
    """Whether a change lies after the last cutoff, if there is one, and not after the target."""
    cond = F.col(col) <= ts_lit(target)
    if last is not None:
        cond = cond & (F.col(col) > ts_lit(last))
    return cond


# --------------------------------------------------------------------------- extracts


def stock_item_changes(
    feed: DataFrame, last: dt.datetime | None, target: dt.datetime
) -> DataFrame:
    """Item versions with ``last < valid_from <= target``; repeats kept, columns unchanged."""
    return feed.filter(in_window("valid_from", last, target)).select(*STOCK_ITEM_COLUMNS)


def with_order_totals(lines: DataFrame) -> DataFrame:
    """Fill the three totals when all are missing: exact decimal arithmetic, half away from zero."""
    q = F.col("quantity").cast("decimal(20,0)")
    up = F.col("unit_price")
    extended = q * up  # exact: two decimals
    tax = F.round((extended * F.col("tax_rate")).cast("decimal(30,5)") / F.lit(100), 2)
    missing = (
        F.col("total_excluding_tax").isNull()
        & F.col("tax_amount").isNull()
        & F.col("total_including_tax").isNull()
        & F.col("quantity").isNotNull()
        & up.isNotNull()
    )
    excl = extended.cast(MONEY)
    tax_m = tax.cast(MONEY)
    return lines.withColumns(
        {
            "total_excluding_tax": F.when(missing, excl).otherwise(F.col("total_excluding_tax")),
            "tax_amount": F.when(missing, tax_m).otherwise(F.col("tax_amount")),
            "total_including_tax": F.when(missing, (excl + tax_m).cast(MONEY)).otherwise(
                F.col("total_including_tax")
            ),
        }
    )


def order_changes(feed: DataFrame, last: dt.datetime | None, target: dt.datetime) -> DataFrame:
    """Order lines with ``last < last_modified_when <= target``, with missing totals computed."""
    return with_order_totals(
        feed.filter(in_window("last_modified_when", last, target)).select(*ORDER_FEED_COLUMNS)
    )


# --------------------------------------------------------------------------- staging checks


def stock_item_stage_check(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows meeting the staging declaration, rejected rows with the first failed rule)."""
    reason = None
    for c in STOCK_ITEM_REQUIRED:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"null {c}")) if reason is None else reason.when(cond, F.lit(f"null {c}"))
    for c, n in STOCK_ITEM_LENGTHS.items():
        reason = reason.when(stored_length(F.col(c)) > n, F.lit(f"{c} longer than {n}"))
    tagged = changes.withColumn("reject_reason", reason)
    good = tagged.filter(F.col("reject_reason").isNull()).select(*STOCK_ITEM_COLUMNS)
    bad = tagged.filter(F.col("reject_reason").isNotNull())
    return good, bad


def order_stage_check(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    reason = None
    for c in ORDER_REQUIRED:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"null {c}")) if reason is None else reason.when(cond, F.lit(f"null {c}"))
    tagged = changes.withColumn("reject_reason", reason)
    return (
        tagged.filter(F.col("reject_reason").isNull()).select(*ORDER_FEED_COLUMNS),
        tagged.filter(F.col("reject_reason").isNotNull()),
    )


# --------------------------------------------------------------------------- merges


@dataclass(frozen=True)
class VersionedDimension:
    """Shape of a type 2 dimension: surrogate key, business key, validity columns, attributes."""

    key: str
    business_key: tuple[str, ...]
    valid_from: str
    valid_to: str
    columns: tuple[str, ...]
    lineage: str = "lineage_key"

    @property
    def stored_columns(self) -> list[str]:
        return [self.key, *self.columns, self.lineage]


STOCK_ITEM = VersionedDimension(
    "stock_item_key", ("stock_item_id",), "valid_from", "valid_to", tuple(STOCK_ITEM_COLUMNS)
)


def merge_scd2(
    stored: DataFrame,
    staged: DataFrame,
    lineage_key: int,
    spec: VersionedDimension = STOCK_ITEM,
) -> DataFrame:
    """Merge staged versions into a type 2 dimension, keeping history.

    A version is (business key, valid_from); copies are one version.  A restaged version replaces
    the stored one and keeps its surrogate key; new versions get keys after the stored maximum in
    (business key, valid_from) order.  Then every version of the touched members ends at the
    earlier of its own valid_to and the next version's valid_from (open versions end at
    ``OPEN_END``).  Members the batch does not touch are carried over unchanged, so the work per
    run follows the batch, not the dimension.
    """
    bk = list(spec.business_key)
    ident = [*bk, spec.valid_from]
    cols = spec.stored_columns
    versions = staged.select(*spec.columns).dropDuplicates(ident)
    touched = versions.select(*bk).distinct()
    untouched = stored.join(touched, bk, "left_anti").select(*cols)
    stored_touched = stored.join(touched, bk, "left_semi")

    existing_keys = stored_touched.select(*ident, spec.key)
    restaged = versions.join(existing_keys, ident, "left")
    kept = stored_touched.join(versions.select(*ident), ident, "left_anti").select(*cols)

    top = stored.agg(F.max(spec.key)).first()[0] or 0
    fresh = with_index(
        restaged.filter(F.col(spec.key).isNull()).drop(spec.key), ident, spec.key, start=top + 1
    )
    replaced = restaged.filter(F.col(spec.key).isNotNull())
    new_rows = replaced.unionByName(fresh.select(*restaged.columns)).withColumn(
        spec.lineage, F.lit(lineage_key).cast("bigint")
    )
    affected = kept.unionByName(new_rows.select(*cols))
    closed = with_next(affected, bk, [spec.valid_from], spec.valid_from, "__next_from")
    own_end = F.coalesce(F.col(spec.valid_to), ts_lit(OPEN_END))  # open versions end at OPEN_END
    closed = closed.withColumn(
        spec.valid_to,
        F.when(F.col("__next_from").isNotNull(), F.least(own_end, F.col("__next_from"))).otherwise(
            own_end
        ),
    )
    return untouched.unionByName(closed.select(*cols))


def replace_documents(
    stored: DataFrame, incoming: DataFrame, document_key: str, changed_at: str
) -> tuple[DataFrame, DataFrame]:
    """Whole-document replacement for a fact fed by a change feed (orders, purchases, ...).

    Returns (stored lines to keep, incoming lines that win).  Per document only the incoming lines
    with its latest change time count; they replace every stored line of the document unless the
    stored lines are later.  Lines repeated in the feed stay separate lines.
    """
    latest = incoming.groupBy(document_key).agg(F.max(changed_at).alias("__s_when"))
    newest = incoming.join(latest, document_key).filter(
        F.col(changed_at) == F.col("__s_when")
    ).drop("__s_when")
    stored_latest = (
        stored.select(document_key, changed_at)
        .join(latest.select(document_key), document_key, "left_semi")
        .groupBy(document_key)
        .agg(F.max(changed_at).alias("__f_when"))
    )
    winners = (
        latest.join(stored_latest, document_key, "left")
        .filter(F.col("__f_when").isNull() | (F.col("__s_when") >= F.col("__f_when")))
        .select(document_key)
    )
    keep = stored.join(winners, document_key, "left_anti")
    return keep, newest.join(winners, document_key, "left_semi")


def resolve_stock_item_keys(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """stock_item_key of the version valid at each line's last_modified_when; 0 when none."""
    found = asof_lookup(
        lines,
        dimension.select("stock_item_id", "valid_from", "valid_to", "stock_item_key"),
        left_key="stock_item_id",
        left_time="last_modified_when",
        right_key="stock_item_id",
        right_time="valid_from",
        right_columns=["stock_item_key", "valid_to"],
        prefix="v_",
    )
    valid = F.col("v_stock_item_key").isNotNull() & (F.col("last_modified_when") < F.col("v_valid_to"))
    return found.withColumn(
        "stock_item_key",
        F.when(valid, F.col("v_stock_item_key")).otherwise(F.lit(UNKNOWN_MEMBER_KEY)).cast("bigint"),
    ).drop("v_stock_item_key", "v_valid_to")


def merge_orders(
    stored: DataFrame, staged: DataFrame, dimension: DataFrame, lineage_key: int
) -> DataFrame:
    """Replace whole orders: a staged order's latest lines replace all its stored lines unless the
    stored lines are later.  Repeated lines stay separate; keys are resolved as of the change."""
    keep, fresh = replace_documents(stored, staged, "order_id", "last_modified_when")
    fresh = resolve_stock_item_keys(fresh, dimension).withColumn(
        "lineage_key", F.lit(lineage_key).cast("bigint")
    )
    return keep.select(*ORDER_FACT_COLUMNS).unionByName(fresh.select(*ORDER_FACT_COLUMNS))


def version_overlaps(dim: DataFrame) -> DataFrame:
    """Pairs of versions (A, B) of one item with A.valid_from < B.valid_from < A.valid_to, and
    versions with an empty validity.  Output-sensitive: versions are numbered in (item, valid_from)
    order, each version finds the last version starting before its own end with an as-of lookup,
    and only the versions in between are emitted, so no all-pairs join is formed."""
    v = dim.select("stock_item_id", "stock_item_key", "valid_from", "valid_to")
    numbered = with_index(v, ["stock_item_id", "valid_from", "stock_item_key"], "pos")
    ends = numbered.select(
        "stock_item_id", "stock_item_key", "pos",
        (F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND")).alias("end_probe"),
    )
    reach = asof_lookup(
        ends, numbered.select("stock_item_id", "valid_from", "pos"),
        left_key="stock_item_id", left_time="end_probe",
        right_key="stock_item_id", right_time="valid_from",
        right_columns=["pos"], prefix="last_",
    )
    pairs = (
        reach.filter(F.col("last_pos") > F.col("pos"))
        .select(
            "stock_item_id",
            F.col("stock_item_key").alias("first_key"),
            F.explode(F.sequence(F.col("pos") + 1, F.col("last_pos"))).alias("pos"),
        )
        .join(numbered.select("pos", F.col("stock_item_key").alias("second_key")), "pos")
        .select("stock_item_id", "first_key", "second_key", F.lit("overlap").alias("reason"))
    )
    empty = dim.filter(F.col("valid_to") <= F.col("valid_from")).select(
        "stock_item_id",
        F.col("stock_item_key").alias("first_key"),
        F.lit(None).cast("bigint").alias("second_key"),
        F.lit("empty").alias("reason"),
    )
    return pairs.unionByName(empty)


ORDER_MONTH = "order_month"  # partition key of facts: month of the order date, as text


def order_month() -> Column:
    return F.coalesce(F.trunc("order_date_key", "month").cast("string"), F.lit("none"))


@dataclass(frozen=True)
class DocumentFact:
    """A fact whose feed sends whole documents (orders, purchases), partitioned by order month."""

    table: str
    document_key: str

    @property
    def schema(self) -> T.StructType:
        return WAREHOUSE_TABLES[self.table]

    @property
    def stored_schema(self) -> T.StructType:
        """The columns in the fact's files: the item's id too, so that a late item's lines can be found."""
        item = T.StructField("stock_item_id", T.LongType())
        return self.schema if item.name in self.schema.names else T.StructType([*self.schema.fields, item])


ORDER_FACT = DocumentFact(ORDER_TABLE, "order_id")

# Latest change of each item's order lines, per order month: one part for each load.
ITEM_INDEX = "integration/order_item_months"


def read_order_fact(warehouse: Warehouse, table: str = ORDER_TABLE) -> DataFrame:
    """The stored order fact (all month partitions)."""
    return warehouse.read_partitions(table, WAREHOUSE_TABLES[ORDER_TABLE])


def write_order_merge(
    warehouse: Warehouse,
    staged: DataFrame,
    dimension: DataFrame,
    lineage_key: int,
    table: str = ORDER_TABLE,
    fact: DocumentFact = ORDER_FACT,
    index_items: bool = False,
) -> list[tuple[str, int, str | None]]:
    """Write the partitions of ``fact`` a merge changes; the caller commits the entries.

    ``index_items`` adds the new lines' items and months to the index that repairs of late items use.

    Only months holding a replaced document's stored lines or its new lines are rewritten, so a
    daily load rewrites the months it touches, not the fact.  The new lines are written once with
    their stock item keys and read back, so the lookup runs once.
    """
    key = fact.document_key
    stored = warehouse.read_partitions(table, fact.stored_schema)
    _, fresh = replace_documents(stored, staged, key, "last_modified_when")
    fresh = (
        resolve_stock_item_keys(fresh, dimension)
        .withColumn("lineage_key", F.lit(lineage_key).cast("bigint"))
        .select(*fact.stored_schema.names)
    )
    _, _, path = warehouse.write_version(f"{table}_new_lines", fresh)
    fresh = warehouse.spark.read.schema(fact.stored_schema).parquet(path).withColumn(ORDER_MONTH, order_month())
    winners = fresh.select(key).distinct()
    stored = stored.withColumn(ORDER_MONTH, order_month())
    # Months holding a winner's old lines or its new lines; months with new lines stay non-empty.
    touched = (
        stored.join(winners, key, "left_semi")
        .select(ORDER_MONTH, F.lit(False).alias("new"))
        .unionByName(fresh.select(ORDER_MONTH, F.lit(True).alias("new")))
        .groupBy(ORDER_MONTH)
        .agg(F.max("new").alias("new"))
        .collect()
    )
    months = sorted(r[0] for r in touched)
    if not months:
        return []
    receiving = {r[0] for r in touched if r[1]}
    rows = stored.filter(F.col(ORDER_MONTH).isin(months)).join(winners, key, "left_anti").unionByName(fresh)
    written = warehouse.write_partitions(table, rows, ORDER_MONTH, months, nonempty=receiving)
    if index_items:
        index = fresh.groupBy("stock_item_id", ORDER_MONTH).agg(F.max("last_modified_when").alias("latest"))
        written.append(warehouse.write_part(ITEM_INDEX, index))
    return written


# --------------------------------------------------------------------------- calendar


def extend_calendar(
    calendar: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Existing rows unchanged plus every missing day of the given years."""
    spark = calendar.sparkSession
    add = None
    for y in sorted(set(int(y) for y in years if y is not None)):
        days = star.date_dimension(spark, dt.date(y, 1, 1), dt.date(y, 12, 31))
        add = days if add is None else add.unionByName(days)
    if add is None:
        return calendar
    missing = add.join(calendar.select("date_key"), "date_key", "left_anti")
    return calendar.unionByName(missing)


def staged_order_years(orders: DataFrame) -> list[int]:
    """Distinct years of the order dates (a handful of values)."""
    return [
        r[0]
        for r in orders.select(F.year("order_date_key").alias("y")).distinct().collect()
        if r[0] is not None
    ]


# --------------------------------------------------------------------------- loads


class RunStopped(Exception):
    """Raised by a hook to stop a run at a step, e.g. for a recovery drill or a maintenance window."""


# A hook is called as hook(table_name, step) after each step; "published" follows publishing.
Hook = Callable[[str, str], None]


def _hook(hook: Hook | None, table: str, step: str) -> None:
    if hook is not None:
        hook(table, step)


def load_stock_item(
    warehouse: Warehouse, feed: DataFrame, target: dt.datetime, hook: Hook | None = None
) -> DataFrame:
    """One incremental load of the stock item dimension (lineage, cutoff, stage, merge, commit)."""
    name = "StockItem"
    lineage_key = warehouse.open_lineage(name, target)
    last = warehouse.last_cutoff(name)
    if last is not None and target <= last:
        changes = feed.limit(0).select(*STOCK_ITEM_COLUMNS)
    else:
        changes = stock_item_changes(feed, last, target)
    good, bad = stock_item_stage_check(changes)
    staged = warehouse.publish({STOCK_ITEM_STAGING: good})[STOCK_ITEM_STAGING]
    warehouse.append("quarantine/stock_item", bad)
    stored = warehouse.read(STOCK_ITEM_TABLE, WAREHOUSE_TABLES[STOCK_ITEM_TABLE])
    merged = merge_scd2(stored, staged, lineage_key)
    published = warehouse.publish({STOCK_ITEM_TABLE: merged})[STOCK_ITEM_TABLE]
    _hook(hook, name, "published")
    warehouse.commit_load(name, target, lineage_key)
    return published


def load_orders(
    warehouse: Warehouse, feed: DataFrame, target: dt.datetime, hook: Hook | None = None, index_items: bool = False
) -> DataFrame:
    """One incremental load of the order fact (lineage, cutoff, stage, merge by order, commit)."""
    name = "Order"
    lineage_key = warehouse.open_lineage(name, target)
    last = warehouse.last_cutoff(name)
    if last is not None and target <= last:
        changes = order_changes(feed.limit(0), None, target)
    else:
        changes = order_changes(feed, last, target)
    good, bad = order_stage_check(changes)
    staged = warehouse.publish({ORDER_STAGING: good})[ORDER_STAGING]
    warehouse.append("quarantine/order", bad)
    dimension = warehouse.read(STOCK_ITEM_TABLE, WAREHOUSE_TABLES[STOCK_ITEM_TABLE])
    warehouse.commit_versions(write_order_merge(warehouse, staged, dimension, lineage_key, index_items=index_items))
    published = read_order_fact(warehouse)
    _hook(hook, name, "published")
    warehouse.commit_load(name, target, lineage_key)
    return published


def extend_published_calendar(warehouse: Warehouse, order_feed: DataFrame, now: dt.datetime) -> None:
    """Publish the calendar with the run's year and every year of the orders about to be loaded."""
    pending = order_feed.filter(in_window("last_modified_when", warehouse.last_cutoff("Order"), run_cutoff(now)))
    calendar = warehouse.read(CALENDAR_TABLE, WAREHOUSE_TABLES[CALENDAR_TABLE])
    warehouse.publish({CALENDAR_TABLE: extend_calendar(calendar, [now.year, *staged_order_years(pending)])})


def daily_load(
    warehouse: Warehouse,
    item_feed: DataFrame,
    order_feed: DataFrame,
    now: dt.datetime,
    hook: Hook | None = None,
) -> DataFrame:
    """Daily entry point: one cutoff, calendar extension, stock item dimension, then order fact."""
    cutoff = run_cutoff(now)
    extend_published_calendar(warehouse, order_feed, now)
    load_stock_item(warehouse, item_feed, cutoff, hook)
    return load_orders(warehouse, order_feed, cutoff, hook)
