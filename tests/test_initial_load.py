"""Full load publishing: clean sources publish; each kind of violation blocks publishing."""

import datetime as dt
from decimal import Decimal as D

import pytest

from dimforge.plans import loads, star
from dimforge.sources.tables import Sources
from dimforge.sources.warehouse import Warehouse
from sources import write_sources

T = dt.datetime

# Made-up bank: one currency, city, customer, employee and account, with three transactions.
CLEAN = {
    "currencies": [(1, "EUR", "Euro", "eur", "Germany")],
    "cities": [(1, "Skopje", "North", 500000)],
    "bank_customers": [(1, "Ana", "Petrova", "F", "1234567890123", dt.date(1990, 1, 1), "North",
                        "070000000", True, 1)],
    "bank_employees": [(1, "Ivo", "Ilic", "987", "Clerk", dt.date(1980, 1, 1), "M", "M",
                        dt.date(2010, 1, 1), 1)],
    "accounts": [(1, "ACC-0001", D("100.00"), 1, 1, 1)],
    "account_transactions": [
        (1, 1, T(2021, 1, 5), D("10.00"), 1),
        (2, 1, T(2021, 2, 5), D("-4.00"), 1),
        (3, 1, T(2021, 2, 6), D("1.00"), 2),
    ],
    "locations": [(1, 1, "ATM One"), (2, 2, "Branch")],
    "location_types": [(1, "ATM"), (2, "Branch")],
}


def _with(**changes):
    tables = {k: list(v) for k, v in CLEAN.items()}
    tables.update(changes)
    return tables


def _load(spark, folder, tables, wh):
    src = Sources(spark, write_sources(spark, folder, tables))
    return loads.initial_load(src, wh)


def test_clean_load_publishes_all_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    result = _load(spark, str(tmp_path / "src"), CLEAN, wh)
    assert result.published
    fact = wh.read("fact/account_details").collect()
    assert [(r.account_details_key, r.customer_key, r.currency_key, r.employee_key, r.account_key,
             r.date_key, r.current_balance) for r in sorted(fact, key=lambda r: r.date_key)] == [
        (1, 1, 1, 1, 1, dt.date(2021, 1, 31), D("10.00")),
        (2, 1, 1, 1, 1, dt.date(2021, 2, 28), D("7.00")),
    ]
    for name in ("dimension/currency", "dimension/customer", "dimension/employee",
                 "dimension/account", "dimension/date"):
        assert wh.read(name).count() > 0


@pytest.mark.parametrize(
    "case, changes, check",
    [
        ("repeated currency id", {"currencies": CLEAN["currencies"] + [(1, "EUX", "Euro2", None, "X")]},
         "primary_key"),
        ("customer without city", {"bank_customers": [
            (1, "Ana", "Petrova", "F", "1234567890123", dt.date(1990, 1, 1), "North", "0", True, None)]},
         "not_null"),
        ("employee without city", {"bank_employees": [
            (1, "Ivo", "Ilic", "987", "Clerk", dt.date(1980, 1, 1), "M", "M", dt.date(2010, 1, 1), None)]},
         "fact_keys"),
        ("16-character national id", {"bank_customers": [
            (1, "Ana", "Petrova", "F", "1234567890123456", dt.date(1990, 1, 1), "North", "0", True, 1)]},
         "length"),
        ("ledger row of an unknown account", {"account_transactions": CLEAN["account_transactions"]
                                              + [(4, 99, T(2021, 3, 1), D("1.00"), 1)]},
         "references"),
    ],
)
def test_violation_blocks_publishing(spark, tmp_path, case, changes, check):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert _load(spark, str(tmp_path / "clean"), CLEAN, wh).published
    before = {n: wh.current_version(n) for n in loads.WAREHOUSE_TABLES}
    result = _load(spark, str(tmp_path / "bad"), _with(**changes), wh)
    assert not result.published, case
    assert not result.violations[check].isEmpty(), case
    assert {n: wh.current_version(n) for n in loads.WAREHOUSE_TABLES} == before


def test_calendar_replacement_lacking_fact_dates_is_refused(spark, tmp_path):
    src = Sources(spark, write_sources(spark, str(tmp_path / "src"), CLEAN))
    fact = star.monthly_snapshot(src.account_transactions, src.accounts,
                                 star.atm_locations(src.locations, src.location_types))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.publish({"dimension/date": star.date_dimension(spark, dt.date(2020, 1, 1), dt.date(2021, 12, 31))})
    missing = loads.replace_calendar(wh, fact, dt.date(2021, 2, 1), dt.date(2024, 12, 31))
    assert [(r.date_key, r.fact_rows) for r in missing.collect()] == [(dt.date(2021, 1, 31), 1)]
    assert wh.read("dimension/date").count() == 366 + 365
    assert loads.replace_calendar(wh, fact, dt.date(2021, 1, 1), dt.date(2021, 12, 31)).isEmpty()
    assert wh.read("dimension/date").count() == 365


def test_reload_by_deletion_continues_keys(spark, tmp_path):
    src = Sources(spark, write_sources(spark, str(tmp_path / "src"), CLEAN))
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def build(start):
        return star.dim_account(src.accounts, start)

    first = loads.reload_dimension_continuing_keys(wh, "dimension/account", build, start_fresh=True)
    second = loads.reload_dimension_continuing_keys(wh, "dimension/account", build)
    third = loads.reload_dimension_continuing_keys(wh, "dimension/account", build)
    assert [r.account_key for r in first.collect()] == [1]
    assert [r.account_key for r in second.collect()] == [2]
    assert [r.account_key for r in third.collect()] == [3]
