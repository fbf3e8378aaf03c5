"""Physical plan shapes that matter at scale."""

from dimforge.jobs import bank
from dimforge.operators.ordering import with_index
from dimforge.plans import star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_scans_ledger_once_without_nested_loops(spark, sf0001):
    df = bank.fact_account_monthly(spark, sf0001)
    plan = _plan(df)
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert plan.count("account_transactions.parquet") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_quarter_summary_scans_ledger_once(spark, sf0001):
    assert _plan(bank.customer_quarter_summary(spark, sf0001)).count("account_transactions.parquet") == 1


def test_ledger_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    df = bank.account_balance_as_of(spark, sf0001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(transaction_date), LessThan(transaction_date" in plan
    assert "location_id" not in plan.split("account_transactions.parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_index_has_no_single_partition_exchange(spark):
    df = spark.range(0, 1000).repartition(8)
    plan = _plan(with_index(df, ["id"], "k"))
    assert "SinglePartition" not in plan


def test_periods_are_summed_without_hash_tables_over_multiplied_months(spark, sf0001):
    fact = bank.fact_account_monthly(spark, sf0001).checkpoint()
    assert "Aggregate" not in _plan(star.period_rollup(fact))


def test_as_written_snapshot_sums_no_months_in_scan_tasks(spark, sf0001):
    plan = _plan(bank.fact_account_monthly_as_written(spark, sf0001))
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert "partial_sum" not in plan.split("REPARTITION_BY_NUM")[1]
