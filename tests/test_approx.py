"""Approximate reports against exact values: every row must keep its error bound."""

import math
from collections import Counter, defaultdict

import pytest

from dimforge.jobs import bank
from dimforge.sources.tables import Sources


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return bank.fact_account_monthly(spark, sf001).select("account_id", "currency_id", "date_key", "current_balance").collect()


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    return Sources(spark, sf001).account_transactions.select("transaction_id", "account_id", "transaction_date").distinct().collect()


def _rank_holds(balances, value, share, error):
    """Whether ``value`` is one of the sorted balances and has a rank near enough to the wanted one."""
    wanted, room = math.ceil(share * len(balances)), max(1, error * len(balances))
    ranks = [i for i, b in enumerate(balances, 1) if b == value]
    return bool(ranks) and ranks[0] - room <= wanted <= ranks[-1] + room


def test_active_accounts(spark, sf001, ledger):
    exact = defaultdict(set)
    for r in ledger:
        exact[r.transaction_date.date().replace(day=1)].add(r.account_id)
    found = {r.month_start: r.approx_accounts for r in bank.approx_active_accounts_by_month(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[m] - len(a)) <= 0.05 * len(a) for m, a in exact.items())


def test_balance_quantiles(spark, sf001, fact):
    exact = defaultdict(list)
    for r in fact:
        if r.current_balance is not None:
            exact[r.currency_id, r.date_key].append(r.current_balance)
    found = bank.approx_balance_quantiles(spark, sf001).collect()
    assert {(r.currency_id, r.date_key): r.n for r in found} == {k: len(v) for k, v in exact.items()}
    for r in found:
        balances = sorted(exact[r.currency_id, r.date_key])
        assert _rank_holds(balances, r.p50, 0.5, 0.01) and _rank_holds(balances, r.p90, 0.9, 0.01)


def test_heavy_accounts(spark, sf001, ledger):
    counts = Counter(r.account_id for r in ledger)
    found = {r.account_id: r.approx_count for r in bank.approx_heavy_accounts(spark, sf001).collect()}
    assert found == {a: n for a, n in counts.items() if n > 0.01 * len(ledger)}


def test_rolling_year(spark, sf001, fact):
    month = lambda d: d.year * 12 + d.month
    accounts, balances = defaultdict(set), defaultdict(list)
    for r in fact:
        for end in range(month(r.date_key), min(month(r.date_key) + 12, 2025 * 12 + 1)):
            accounts[r.currency_id, end].add(r.account_id)
            if r.current_balance is not None:
                balances[r.currency_id, end].append(r.current_balance)
    found = {(r.currency_id, month(r.date_key)): r for r in bank.approx_rolling_year(spark, sf001).collect()}
    assert found.keys() == accounts.keys()
    for key, r in found.items():
        held = sorted(balances[key])
        assert r.n == len(held) and abs(r.approx_accounts - len(accounts[key])) <= max(1, 0.05 * len(accounts[key]))
        assert (r.p50, r.p90) == (None, None) if not held else _rank_holds(held, r.p50, 0.5, 0.01) and _rank_holds(held, r.p90, 0.9, 0.01)
