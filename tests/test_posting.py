"""The posting-day log against a snapshot for every single day, with overlapping, repeated and missing batches."""

import datetime as dt
import random
from decimal import Decimal

from dimforge.plans import posting, star
from dimforge.sources.tables import SOURCE_SCHEMAS
from dimforge.sources.warehouse import Warehouse


def test_the_earliest_day_covers_overlapping_ranges(spark):
    draw = random.Random(2)
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    ranges = [(low, low + draw.choice([0, 1, 5, 40, 300]), day(draw.randrange(99))) for low in draw.choices(range(-50, 900), k=60)]
    found = posting.earliest_cover(spark.createDataFrame(ranges, "low long, high long, posted_on date")).collect()
    got = {i: r.posted_on for r in found for i in range(r.low, r.high)}
    assert sum(r.high - r.low for r in found) == len(got)
    assert got == {i: min(d for a, z, d in ranges if a <= i < z) for i in range(-50, 1300) if any(a <= i < z for a, z, _ in ranges)}


def _source(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def test_log_equals_a_snapshot_for_every_day(spark, scratch):
    draw = random.Random(3)
    when = lambda: dt.datetime(2018, 12, 1) + dt.timedelta(hours=draw.randrange(24 * 200))
    amount = lambda: draw.choice([None, *map(Decimal, (0, 1, -1, 5, -5, draw.randrange(-90, 90)))])
    ledger = [(i, draw.choice([1, 1, 2, 3, 9]), when(), amount(), draw.choice([1, 2, None])) for i in range(1, 160)]
    ledger += ledger[5:20]
    day = [dt.date(2019, 3, d) for d in range(1, 9)]
    # Day 4 covers what days 1 and 2 did and more, day 6 repeats day 3, and ids 121 to 130 never arrive.
    ranges = [(0, 1, 30), (1, 25, 50), (2, 51, 70), (3, 20, 90), (4, 91, 120), (5, 51, 70), (6, 131, 159), (7, 1, 2), (7, 400, 500), (2, 9, 8)]
    batches = [(n, day[d], a, z) for n, (d, a, z) in enumerate(ranges)]
    accounts = [(i, str(i), None, i, 1, None) for i in (1, 2, 3, 4)]
    ledger, batches, accounts = (_source(spark, n, r) for n, r in (("account_transactions", ledger), ("posting_batches", batches), ("accounts", accounts)))
    atm = spark.createDataFrame([(2,)], "location_id long")

    warehouse = Warehouse(spark, scratch)
    log = posting.load_postings(warehouse, ledger, batches, accounts, atm).collect()
    want, before = [], {}
    for d in day:
        known = [r.transaction_id for r in ledger.select("transaction_id").distinct().collect()
                 if any(day[n] <= d and a <= r.transaction_id <= z for n, a, z in ranges)]
        now = star.monthly_snapshot(ledger.filter(ledger.transaction_id.isin(known)), accounts, atm).collect()
        now = {(r.account_id, r.date_key): tuple(r[c] for c in posting.MEASURES) for r in now}
        want += [(d, *k, *v) for k, v in now.items() if before.get(k) != v]
        before = now
    assert sorted(map(tuple, log), key=str) == sorted(want, key=str)
    last = {(r.account_id, r.date_key): tuple(r[c] for c in posting.MEASURES) for r in warehouse.read(posting.SNAPSHOT_TABLE).collect()}
    assert last == before


def test_states_are_not_dealt_out_again(spark, monkeypatch):
    monkeypatch.setattr(posting, "_TASK_ROWS", 1)
    month = dt.datetime(2020, 5, 1)
    arrived = spark.createDataFrame([(i % 3, month, Decimal(1), None, month.date()) for i in range(9)],
                                    "account_id long, transaction_date timestamp_ntz, amount decimal(18,2), location_id long, posted_on date")
    log = posting.posting_log(arrived, spark.range(3).toDF("account_id"), spark.createDataFrame([], "location_id long"))
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(account_id" in plan and "ENSURE_REQUIREMENTS" not in plan.replace("BroadcastExchange", "")
