"""Payroll tables: lookups, locations, employees with even buckets, and the monthly salary table.

The salary table is a pure projection of (employee, year, month): pay components and leave days are
computed in one ``withColumns`` pass instead of successive in-place updates, so rerunning the job
never compounds a value and no step needs a shuffle.  Rows per employee come from a generator
(``explode`` of the month sequence), not from a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import rtrim_spaces, split_at_first_space
from dimforge.operators.ordering import ntile_from_index, with_index
from dimforge.sources.tables import MONEY

# Seniority level names, ids 1..10 in this order (the third keeps its historical spelling).
SENIORITY_LEVELS = [
    "Junior", "Intermediate", "Senor", "Lead", "Project Manager", "Division Manager",
    "Office manager", "CEO", "CTO", "CIO",
]

# Department names, ids 1..10 in this order.
DEPARTMENTS = [
    "Personal Banking & Operations",
    "Digital Banking Department",
    "Retail Banking & Marketing Department",
    "Wealth Management & Third Party Products",
    "International Banking Division & DFB",
    "Treasury",
    "Information Technology",
    "Corporate Communications",
    "Support Services & Branch Expansion",
    "Human Resources",
]

FIRST_YEAR, LAST_YEAR = 2001, 2020
GROSS_MIN, GROSS_SPAN = 30000, 30001  # gross = 30000 + h mod 30001, so 30000..60000
NET_RATE = Decimal("0.9")
REGULAR_RATE = Decimal("0.8")

SALARY_COLUMNS = [
    "salary_id", "employee_id", "month", "year", "gross_amount", "net_amount",
    "regular_work_amount", "bonus_amount", "overtime_amount", "vacation_days", "sick_leave_days",
]
EMPLOYEE_RANK = "employee_rank"
EMPLOYEE_COLUMNS = [
    "employee_id", "first_name", "last_name", "location_id", "seniority_level_id", "department_id",
]


def lookup_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(id, name) rows with ids 1..n in list order."""
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "id int, name string"
    )


def hr_locations(countries: DataFrame) -> DataFrame:
    """Location table: one row per country, ids 1..n by country name (code point order)."""
    out = with_index(
        countries.select("country_name", "continent", "region"),
        ["country_name", "continent", "region"],
        "location_id",
    )
    return out.select(
        F.col("location_id").cast("int").alias("location_id"), "country_name", "continent", "region"
    )


def hr_employees(people: DataFrame) -> DataFrame:
    """Employees from people: the system person (id 1) is dropped, names split at the first space."""
    first, last = split_at_first_space(F.col("full_name"))
    one = F.lit(1).cast("int")
    return people.filter(F.col("person_id") > 1).select(
        F.col("person_id").alias("employee_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        one.alias("location_id"),
        one.alias("seniority_level_id"),
        one.alias("department_id"),
    )


def _name_order(c: str) -> Column:
    return F.lower(rtrim_spaces(F.col(c)))


def assign_buckets(
    employees: DataFrame,
    n_locations: int,
    n_seniority: int = 10,
    n_departments: int = 10,
    keep_rank: bool = False,
) -> DataFrame:
    """Tile employees evenly: seniority by id, location by first name, department by last name.

    Names compare case-insensitively with trailing spaces ignored; ties go by employee_id.  Each
    tiling ranks the rows with a range-partitioned index, never a single-partition window.
    ``keep_rank`` keeps the employee-id rank (``employee_rank``) for :func:`salary_grid`.
    """
    base = employees.select("employee_id", "first_name", "last_name")
    n = base.count()
    ranked = with_index(base, ["employee_id"], "r_sen")
    ranked = with_index(ranked, [_name_order("first_name"), "employee_id"], "r_loc")
    ranked = with_index(ranked, [_name_order("last_name"), "employee_id"], "r_dep")
    out = ranked.select(
        "employee_id",
        "first_name",
        "last_name",
        ntile_from_index(F.col("r_loc"), n, n_locations).alias("location_id"),
        ntile_from_index(F.col("r_sen"), n, n_seniority).alias("seniority_level_id"),
        ntile_from_index(F.col("r_dep"), n, n_departments).alias("department_id"),
        F.col("r_sen").alias(EMPLOYEE_RANK),
    )
    return out if keep_rank else out.drop(EMPLOYEE_RANK)


def default_gross(seed: int, employee_id: Column, year: Column, month: Column) -> Column:
    """Reproducible pseudo-random gross: 30000 + (first 8 hex digits of md5('seed|e|y|m')) mod 30001."""
    text = F.concat_ws("|", F.lit(str(seed)), employee_id.cast("string"), year.cast("string"), month.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (F.lit(GROSS_MIN) + h % GROSS_SPAN).cast(MONEY)


def salary_grid(
    employees: DataFrame,
    seed: int = 42,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    gross: Column | None = None,
) -> DataFrame:
    """One row per employee and month of ``first_year``..``last_year`` with a gross amount.

    salary_id numbers rows by employee_id, year, month; other amounts start at 0.00.  ``gross``
    may replace the default hash with any expression of employee_id, year and month.  An
    ``employee_rank`` column (1..n by employee_id), when present, is used instead of ranking again.
    """
    periods = (last_year - first_year + 1) * 12
    if EMPLOYEE_RANK in employees.columns:
        ranked = employees.select("employee_id", F.col(EMPLOYEE_RANK).alias("emp_rank"))
    else:
        ranked = with_index(employees.select("employee_id"), ["employee_id"], "emp_rank")
    grid = ranked.withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))))
    year = (F.lit(first_year) + F.floor(F.col("p") / 12)).cast("smallint")
    month = (F.col("p") % 12 + 1).cast("smallint")
    grid = grid.select(
        ((F.col("emp_rank") - 1) * periods + F.col("p") + 1).cast("bigint").alias("salary_id"),
        "employee_id",
        month.alias("month"),
        year.alias("year"),
    )
    g = gross if gross is not None else default_gross(seed, F.col("employee_id"), F.col("year"), F.col("month"))
    zero = F.lit(0).cast(MONEY)
    return grid.select(
        "salary_id", "employee_id", "month", "year",
        g.cast(MONEY).alias("gross_amount"),
        zero.alias("net_amount"), zero.alias("regular_work_amount"), zero.alias("bonus_amount"),
        zero.alias("overtime_amount"),
        F.lit(0).cast("smallint").alias("vacation_days"),
        F.lit(0).cast("smallint").alias("sick_leave_days"),
    )


def pay_components(salary: DataFrame) -> DataFrame:
    """Net 90% of gross, regular 80% of net, the rest bonus in odd and overtime in even months.

    Each amount is rounded to cents (half away from zero) before the next rule uses it.
    """
    net = (F.col("gross_amount") * F.lit(NET_RATE)).cast(MONEY)
    regular = (net * F.lit(REGULAR_RATE)).cast(MONEY)
    rest = (net - regular).cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    odd = F.col("month") % 2 == 1
    return salary.withColumns(
        {
            "net_amount": net,
            "regular_work_amount": regular,
            "bonus_amount": F.when(odd, rest).otherwise(zero),
            "overtime_amount": F.when(~odd, rest).otherwise(zero),
        }
    ).select(*SALARY_COLUMNS)


def leave_days(salary: DataFrame) -> DataFrame:
    """Vacation and sick days as a pure function of employee, month and year."""
    e = F.col("employee_id")
    r = (e + F.col("month") + F.col("year")) % 5
    base = F.when(F.col("month").isin(7, 12), 10).otherwise(0)
    vacation = base + F.when(r == 1, e % 2).otherwise(0) + F.when(r == 2, e % 3).otherwise(0)
    sick = F.when(r == 2, e % 8).otherwise(0)
    return salary.withColumns(
        {"vacation_days": vacation.cast("smallint"), "sick_leave_days": sick.cast("smallint")}
    ).select(*SALARY_COLUMNS)


def gross_range(salary: DataFrame) -> DataFrame:
    return salary.agg(
        F.min("gross_amount").alias("min_gross"), F.max("gross_amount").alias("max_gross")
    )


def reconcile(salary: DataFrame) -> DataFrame:
    """Rows whose net differs from regular + bonus + overtime (rows with nulls are skipped)."""
    total = F.col("regular_work_amount") + F.col("bonus_amount") + F.col("overtime_amount")
    return salary.filter(F.col("net_amount") != total)


def vacation_totals(salary: DataFrame) -> DataFrame:
    """Vacation days per employee and year, largest totals first."""
    return (
        salary.groupBy("employee_id", "year")
        .agg(F.sum("vacation_days").cast("bigint").alias("vacation_days_total"))
        .orderBy(F.desc("vacation_days_total"), "employee_id", "year")
    )


def department_payroll_year(employees: DataFrame, salary: DataFrame) -> DataFrame:
    """Headcount, pay and leave totals per department and year."""
    return (
        salary.join(employees.select("employee_id", "department_id"), "employee_id", "inner")
        .groupBy("department_id", "year")
        .agg(
            F.count_distinct("employee_id").alias("employees"),
            F.sum("gross_amount").cast(MONEY).alias("gross_total"),
            F.sum("net_amount").cast(MONEY).alias("net_total"),
            F.sum("bonus_amount").cast(MONEY).alias("bonus_total"),
            F.sum("overtime_amount").cast(MONEY).alias("overtime_total"),
            F.sum("vacation_days").cast("bigint").alias("vacation_days_total"),
            F.sum("sick_leave_days").cast("bigint").alias("sick_leave_days_total"),
        )
    )


def salaries(employees: DataFrame, seed: int = 42) -> DataFrame:
    """The finished salary table: grid, pay components and leave days."""
    return leave_days(pay_components(salary_grid(employees, seed)))


def payroll_checks(locations: DataFrame, employees: DataFrame, salary: DataFrame) -> dict[str, DataFrame]:
    """Violations that block publishing the payroll tables."""
    out_of_range = salary.filter(
        ~F.col("gross_amount").between(F.lit(GROSS_MIN).cast(MONEY), F.lit(GROSS_MIN + GROSS_SPAN - 1).cast(MONEY))
    )
    unknown_location = employees.join(
        locations.select("location_id"), "location_id", "left_anti"
    )
    return {
        "reconcile": reconcile(salary),
        "gross_range": out_of_range,
        "employee_location": unknown_location,
    }


def payroll_load(
    people: DataFrame,
    countries: DataFrame,
    warehouse,
    seniority_levels: Sequence[str] = SENIORITY_LEVELS,
    departments: Sequence[str] = DEPARTMENTS,
    seed: int = 42,
) -> tuple[DataFrame, bool]:
    """Build every payroll table and publish them together only when all checks pass.

    Returns the salary table (as published, or as built when publishing was refused) and
    whether it was published.
    """
    spark = people.sparkSession
    locations = hr_locations(countries)
    n_locations = locations.count()
    ranked = assign_buckets(hr_employees(people), n_locations, keep_rank=True)
    salary = salaries(ranked, seed)
    tables = {
        "payroll/seniority_level": lookup_table(spark, seniority_levels),
        "payroll/department": lookup_table(spark, departments),
        "payroll/location": locations,
        "payroll/employee": ranked.drop(EMPLOYEE_RANK),
        "payroll/salary": salary,
    }
    staged = {name: warehouse.write_version(name, df) for name, df in tables.items()}
    written = {name: spark.read.parquet(path) for name, (_, _, path) in staged.items()}
    checks = payroll_checks(written["payroll/location"], written["payroll/employee"], written["payroll/salary"])
    if any(not df.isEmpty() for df in checks.values()):
        return written["payroll/salary"], False
    warehouse.commit_versions(list(staged.values()))
    return written["payroll/salary"], True
