"""Small hand-computed cases: the ledger, the calendar, pay and leave, names and tiles."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dimforge.plans import payroll as P
from dimforge.plans import star
from dimforge.sources.tables import Sources
from sources import write_sources

TS = dt.datetime
CAL_2021 = star.CalendarRange(dt.date(2021, 1, 1), dt.date(2021, 12, 31))

# Made-up ledger: ids, accounts, times, amounts and locations chosen to hit each edge case.
LEDGER = [
    (1, 1, TS(2021, 1, 5, 9), D("1000.75"), 2),
    (2, 1, TS(2021, 1, 10, 12), D("-200.50"), 1),
    (3, 1, TS(2021, 1, 31, 0), D("-50.25"), 2),
    (4, 1, TS(2021, 1, 31, 15, 30), D("-100.00"), 1),
    (5, 1, TS(2021, 3, 2, 8), D("300.00"), 1),
    (6, 1, TS(2021, 3, 3, 8), D("0.00"), 2),
    (7, 1, TS(2021, 3, 4, 8), D("-20.00"), None),
    (8, 2, TS(2020, 12, 15, 10), D("500.00"), 2),
    (9, 2, TS(2021, 2, 1, 10), None, 2),
    (10, 3, TS(2021, 2, 28, 18), D("40.00"), 2),
]
ACCOUNTS = [
    (1, "A1", D("100.00"), 10, 1, 100),
    (2, "A2", None, 20, 1, 100),
    (3, "A3", D("0.00"), 30, 2, None),
]


@pytest.fixture(scope="module")
def bank_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bank"))
    return write_sources(
        spark,
        folder,
        {
            "account_transactions": LEDGER,
            "accounts": ACCOUNTS,
            "locations": [(1, 1, "Main St ATM"), (2, 2, "Branch")],
            "location_types": [(1, "ATM"), (2, "Branch")],
        },
    )


def _by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_monthly_snapshot_default(spark, bank_dir):
    src = Sources(spark, bank_dir)
    atm = star.atm_locations(src.locations, src.location_types)
    fact = star.monthly_snapshot(src.account_transactions, src.accounts, atm, CAL_2021)
    rows = _by_key(fact, "account_id", "date_key")
    expected = {
        (1, dt.date(2021, 1, 31)): ("650.00", 1, "1000.75", 3, "-350.75", 2, "-300.50"),
        (1, dt.date(2021, 3, 31)): ("930.00", 1, "300.00", 1, "-20.00", 0, "0.00"),
        (2, dt.date(2021, 2, 28)): ("500.00", 0, "0.00", 0, "0.00", 0, "0.00"),
        (3, dt.date(2021, 2, 28)): ("40.00", 1, "40.00", 0, "0.00", 0, "0.00"),
    }
    assert set(rows) == set(expected)
    for key, (bal, ic, ia, oc, oa, ac, aa) in expected.items():
        r = rows[key]
        got = (r.current_balance, r.inflow_count, r.inflow_amount, r.outflow_count,
               r.outflow_amount, r.atm_outflow_count, r.atm_outflow_amount)
        assert got == (D(bal), ic, D(ia), oc, D(oa), ac, D(aa)), key
    assert rows[(1, dt.date(2021, 1, 31))].customer_id == 10


def test_monthly_snapshot_as_written(spark, bank_dir):
    src = Sources(spark, bank_dir)
    atm = star.atm_locations(src.locations, src.location_types)
    fact = star.monthly_snapshot_as_written(src.account_transactions, src.accounts, atm, CAL_2021)
    rows = fact.collect()
    counts = {}
    for r in rows:
        counts[(r.account_id, r.date_key)] = counts.get((r.account_id, r.date_key), 0) + 1
    assert counts == {
        (1, dt.date(2021, 1, 31)): 4,
        (1, dt.date(2021, 3, 31)): 3,
        (2, dt.date(2021, 2, 28)): 1,
        (3, dt.date(2021, 2, 28)): 1,
    }
    one = {(r.account_id, r.date_key): r for r in rows}
    jan = one[(1, dt.date(2021, 1, 31))]
    assert (jan.current_balance, jan.inflow_count, jan.inflow_amount, jan.outflow_count,
            jan.outflow_amount, jan.atm_outflow_count, jan.atm_outflow_amount) == (
        D("750.00"), 1, 1000, 2, -250, 1, -200)
    late = one[(3, dt.date(2021, 2, 28))]
    assert late.current_balance is None and late.inflow_count == 0 and late.inflow_amount == 0


def test_balance_change_equals_flows(spark, bank_dir):
    src = Sources(spark, bank_dir)
    atm = star.atm_locations(src.locations, src.location_types)
    fact = star.monthly_snapshot(src.account_transactions, src.accounts, atm, CAL_2021)
    rows = sorted(fact.filter(F.col("account_id") == 1).collect(), key=lambda r: r.date_key)
    prev = D("0")
    for r in rows:
        assert r.current_balance - prev == r.inflow_amount + r.outflow_amount
        prev = r.current_balance


@pytest.mark.parametrize(
    "day, weekday, dow, doy, wom, woy, iso, month_year, ldq",
    [
        (dt.date(2000, 12, 31), 1, 5, 366, 6, 54, 52, "Dec2000", dt.date(2000, 12, 31)),
        (dt.date(2020, 2, 29), 7, 5, 60, 5, 9, 9, "Feb2020", dt.date(2020, 3, 31)),
        (dt.date(2021, 1, 1), 6, 1, 1, 1, 1, 53, "Jan2021", dt.date(2021, 3, 31)),
        (dt.date(2021, 1, 3), 1, 1, 3, 2, 2, 53, "Jan2021", dt.date(2021, 3, 31)),
    ],
)
def test_calendar_attributes(spark, day, weekday, dow, doy, wom, woy, iso, month_year, ldq):
    r = star.date_dimension(spark, day, day).first()
    assert (r.weekday, r.dow_in_month, r.day_of_year, r.week_of_month, r.week_of_year,
            r.iso_week_of_year, r.month_year, r.last_day_of_quarter) == (
        weekday, dow, doy, wom, woy, iso, month_year, ldq)


def test_calendar_suffix_names_and_holidays(spark):
    hol = spark.createDataFrame([(dt.date(2021, 12, 25), "Christmas Day")], "d date, t string")
    cal = star.date_dimension(spark, dt.date(2021, 12, 1), dt.date(2021, 12, 31), hol)
    rows = {r.date_key.day: r for r in cal.collect()}
    assert len(rows) == 31
    assert [rows[d].day_suffix for d in (1, 2, 3, 4, 11, 21, 22, 23, 31)] == [
        "st", "nd", "rd", "th", "th", "st", "nd", "rd", "st"]
    assert rows[25].is_holiday and rows[25].holiday_text == "Christmas Day"
    assert not rows[24].is_holiday and rows[24].holiday_text is None
    assert rows[1].quarter_name == "Fourth" and rows[1].month_name == "December"
    assert rows[1].mmyyyy == "122021" and rows[1].first_day_of_next_year == dt.date(2022, 1, 1)


@pytest.mark.parametrize(
    "e, year, month, gross, net, regular, bonus, overtime, vacation, sick",
    [
        (1, 2001, 1, "30000.00", "27000.00", "21600.00", "5400.00", "0.00", 0, 0),
        (1, 2001, 4, "60000.00", "54000.00", "43200.00", "0.00", "10800.00", 1, 0),
        (5, 2001, 1, "45001.00", "40500.90", "32400.72", "8100.18", "0.00", 2, 5),
        (5, 2004, 7, "30001.00", "27000.90", "21600.72", "5400.18", "0.00", 11, 0),
        (5, 2005, 12, "33333.35", "30000.02", "24000.02", "0.00", "6000.00", 12, 5),
    ],
)
def test_pay_and_leave(spark, e, year, month, gross, net, regular, bonus, overtime, vacation, sick):
    grid = P.salary_grid(
        spark.createDataFrame([(e,)], "employee_id bigint"), gross=F.lit(D(gross))
    ).filter((F.col("year") == year) & (F.col("month") == month))
    r = P.leave_days(P.pay_components(grid)).first()
    assert (r.gross_amount, r.net_amount, r.regular_work_amount, r.bonus_amount,
            r.overtime_amount, r.vacation_days, r.sick_leave_days) == (
        D(gross), D(net), D(regular), D(bonus), D(overtime), vacation, sick)


def test_default_gross_is_seeded(spark):
    emps = spark.createDataFrame([(1,), (7,)], "employee_id bigint")
    grid = {(r.employee_id, r.year, r.month): r.gross_amount for r in P.salary_grid(emps, seed=42).collect()}
    assert grid[(1, 2001, 1)] == D("52637.00")
    assert grid[(7, 2020, 12)] == D("55968.00")
    assert len(grid) == 480
    assert all(D("30000") <= g <= D("60000") for g in grid.values())


def test_salary_ids_follow_employee_year_month(spark):
    emps = spark.createDataFrame([(9,), (3,)], "employee_id bigint")
    rows = P.salary_grid(emps).orderBy("salary_id").collect()
    assert [r.salary_id for r in rows] == list(range(1, 481))
    assert (rows[0].employee_id, rows[0].year, rows[0].month) == (3, 2001, 1)
    assert (rows[240].employee_id, rows[240].year, rows[240].month) == (9, 2001, 1)


def test_name_split(spark):
    # Made-up people; person 1 is the system account and is dropped.
    people = spark.createDataFrame(
        [(1, "System", None, False, False), (2, "Ann Lee", None, True, False),
         (3, "Cher", None, True, False), (4, "Jo van Dam", None, True, True),
         (5, " Ann", None, True, False), (6, "Ivan  Petrov", None, True, False)],
        "person_id bigint, full_name string, preferred_name string, "
        "is_employee boolean, is_salesperson boolean",
    )
    got = {r.employee_id: (r.first_name, r.last_name) for r in P.hr_employees(people).collect()}
    assert got == {2: ("Ann ", "Lee"), 3: ("", "Cher"), 4: ("Jo ", "van Dam"), 5: (" ", "Ann"),
                   6: ("Ivan ", " Petrov")}


@pytest.mark.parametrize("n, k", [(23, 10), (7, 190), (10, 10), (1, 3), (100, 7)])
def test_tile_sizes(spark, n, k):
    emps = spark.createDataFrame(
        [(i, f"F{i % 4} ", f"L{i % 3}") for i in range(1, n + 1)],
        "employee_id bigint, first_name string, last_name string",
    ).withColumns({"location_id": F.lit(1), "seniority_level_id": F.lit(1), "department_id": F.lit(1)})
    rows = P.assign_buckets(emps, n_locations=k, n_seniority=k, n_departments=k).collect()
    for col in ("location_id", "seniority_level_id", "department_id"):
        sizes = {}
        for r in rows:
            sizes[r[col]] = sizes.get(r[col], 0) + 1
        expected = [n // k + (1 if b < n % k else 0) for b in range(min(n, k))]
        assert [sizes[b + 1] for b in range(min(n, k))] == expected
    if (n, k) == (23, 10):
        seniority = {r.employee_id: r.seniority_level_id for r in rows}
        assert [seniority[i] for i in (1, 3, 4, 9, 10, 23)] == [1, 1, 2, 3, 4, 10]


@pytest.mark.parametrize(
    "filters",
    [
        {"customer_id": 10, "currency_id": 1},
        {"customer_id": None, "currency_id": 1, "employee_id": 100},
        {"customer_id": None, "currency_id": None, "account_id": 1,
         "date_from": dt.date(2021, 2, 1), "date_to": dt.date(2021, 12, 31)},
        {"customer_id": 30, "currency_id": 2, "employee_id": 100},
    ],
)
def test_slice_equals_filtered_snapshot(spark, bank_dir, filters):
    src = Sources(spark, bank_dir)
    atm = star.atm_locations(src.locations, src.location_types)
    full = star.monthly_snapshot(src.account_transactions, src.accounts, atm, CAL_2021)
    want = sorted(map(tuple, star.fact_slice(full, **filters).collect()))
    got = sorted(map(tuple, star.sliced_snapshot(
        src.account_transactions, src.accounts, atm, CAL_2021, **filters).collect()))
    assert got == want
