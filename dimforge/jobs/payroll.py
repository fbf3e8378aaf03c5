"""Payroll queries: each takes ``(spark, source_dir)`` and returns a DataFrame.

The people list becomes the employee table and a 20-year monthly salary table.  The SQL constants
restate several results in DuckDB SQL over the raw ``people`` and ``countries`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans import payroll as P
from dimforge.sources.tables import Sources
from dimforge.sources.warehouse import stored


def _employees(src: Sources) -> DataFrame:
    return P.hr_employees(src.people)


def _bucketed(src: Sources) -> DataFrame:
    return P.assign_buckets(_employees(src), src.countries.count())


def hr_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll locations from the country list, ids in country-name order."""
    return stored(P.hr_locations(Sources(spark, source_dir).countries), "payroll/locations")


def hr_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees from people: system person dropped, names split at the first space."""
    return _employees(Sources(spark, source_dir))


def hr_assign_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees tiled evenly over seniority levels, locations and departments."""
    return stored(_bucketed(Sources(spark, source_dir)), "payroll/employees")


def hr_salary_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """One salary row per employee and month of 2001-2020 with the seeded gross amount."""
    return P.salary_grid(_employees(Sources(spark, source_dir)), seed=42)


def hr_pay_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The salary grid with net, regular, bonus and overtime amounts."""
    return P.pay_components(P.salary_grid(_employees(Sources(spark, source_dir)), seed=42))


def hr_leave_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finished salary table: pay components plus vacation and sick-leave days."""
    return P.salaries(_employees(Sources(spark, source_dir)), seed=42)


def hr_gross_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest and largest gross salary."""
    return P.gross_range(P.salary_grid(_employees(Sources(spark, source_dir)), seed=42))


def hr_vacation_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vacation days per employee and year, largest totals first."""
    return P.vacation_totals(P.salaries(_employees(Sources(spark, source_dir)), seed=42))


def hr_department_payroll_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount, pay and leave totals per department and year."""
    src = Sources(spark, source_dir)
    return P.department_payroll_year(_bucketed(src), P.salaries(_employees(src), seed=42))


def payroll_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole payroll job into a fresh warehouse; returns the salary table."""
    from dimforge.session import scratch_path
    from dimforge.sources.warehouse import Warehouse

    src = Sources(spark, source_dir)
    salary, _ = P.payroll_load(src.people, src.countries, Warehouse(spark, scratch_path(spark, "payroll")))
    return salary


# --------------------------------------------------------------------------- results stated in SQL

HR_EMPLOYEES_SQL = """
SELECT person_id AS employee_id,
  CASE WHEN strpos(full_name, ' ') > 0 THEN substr(full_name, 1, strpos(full_name, ' ')) ELSE '' END AS first_name,
  CASE WHEN strpos(full_name, ' ') > 0 THEN substr(full_name, strpos(full_name, ' ') + 1) ELSE full_name END AS last_name,
  1 AS location_id, 1 AS seniority_level_id, 1 AS department_id
FROM people WHERE person_id > 1
"""

HR_LOCATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country_name, continent, region) AS INTEGER) AS location_id,
  country_name, continent, region FROM countries
"""

HR_ASSIGN_BUCKETS_SQL = f"""
WITH e AS ({HR_EMPLOYEES_SQL})
SELECT employee_id, first_name, last_name,
  CAST(ntile((SELECT count(*) FROM countries)) OVER (ORDER BY lower(rtrim(first_name)), employee_id) AS INTEGER) AS location_id,
  CAST(ntile(10) OVER (ORDER BY employee_id) AS INTEGER) AS seniority_level_id,
  CAST(ntile(10) OVER (ORDER BY lower(rtrim(last_name)), employee_id) AS INTEGER) AS department_id
FROM e
"""

_GRID_SQL = f"""
WITH e AS ({HR_EMPLOYEES_SQL}),
p AS (SELECT y, m FROM range(2001, 2021) t(y), range(1, 13) u(m)),
g AS (
  SELECT e.employee_id, CAST(p.m AS SMALLINT) AS month, CAST(p.y AS SMALLINT) AS year,
    CAST(30000 + (('0x' || substr(md5('42|' || e.employee_id || '|' || p.y || '|' || p.m), 1, 8))::UBIGINT % 30001)
      AS DECIMAL(18,2)) AS gross_amount
  FROM e, p
),
n AS (SELECT *, CAST(round(gross_amount * 0.9, 2) AS DECIMAL(18,2)) AS net_amount FROM g),
r AS (SELECT *, CAST(round(net_amount * 0.8, 2) AS DECIMAL(18,2)) AS regular_work_amount FROM n)
SELECT CAST(row_number() OVER (ORDER BY employee_id, year, month) AS BIGINT) AS salary_id,
  employee_id, month, year, gross_amount, net_amount, regular_work_amount,
  CASE WHEN month % 2 = 1 THEN net_amount - regular_work_amount ELSE 0 END AS bonus_amount,
  CASE WHEN month % 2 = 0 THEN net_amount - regular_work_amount ELSE 0 END AS overtime_amount,
  CAST((CASE WHEN month IN (7, 12) THEN 10 ELSE 0 END)
    + (CASE WHEN (employee_id + month + year) % 5 = 1 THEN employee_id % 2 ELSE 0 END)
    + (CASE WHEN (employee_id + month + year) % 5 = 2 THEN employee_id % 3 ELSE 0 END) AS SMALLINT) AS vacation_days,
  CAST(CASE WHEN (employee_id + month + year) % 5 = 2 THEN employee_id % 8 ELSE 0 END AS SMALLINT) AS sick_leave_days
FROM r
"""

HR_LEAVE_DAYS_SQL = _GRID_SQL

HR_GROSS_RANGE_SQL = f"SELECT min(gross_amount) AS min_gross, max(gross_amount) AS max_gross FROM ({_GRID_SQL})"

HR_VACATION_TOTALS_SQL = f"""
SELECT employee_id, year, CAST(sum(vacation_days) AS BIGINT) AS vacation_days_total
FROM ({_GRID_SQL}) GROUP BY employee_id, year
"""

HR_DEPARTMENT_PAYROLL_YEAR_SQL = f"""
SELECT b.department_id, s.year, CAST(count(DISTINCT s.employee_id) AS BIGINT) AS employees,
  CAST(sum(gross_amount) AS DECIMAL(18,2)) AS gross_total, CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_total,
  CAST(sum(bonus_amount) AS DECIMAL(18,2)) AS bonus_total, CAST(sum(overtime_amount) AS DECIMAL(18,2)) AS overtime_total,
  CAST(sum(vacation_days) AS BIGINT) AS vacation_days_total, CAST(sum(sick_leave_days) AS BIGINT) AS sick_leave_days_total
FROM ({_GRID_SQL}) s JOIN ({HR_ASSIGN_BUCKETS_SQL}) b ON b.employee_id = s.employee_id
GROUP BY b.department_id, s.year
"""
