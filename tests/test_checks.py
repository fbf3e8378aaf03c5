"""Constraint checks on small tables: exactly which columns, keys, counts and lengths they report."""

import datetime as dt

from dimforge.operators import quality


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_fact_keys_that_are_null_or_missing(spark):
    day = dt.date(2024, 1, 31)
    fact = spark.createDataFrame([(1, 1, day), (1, 7, day), (None, 7, day), (3, None, None), (3, 2, dt.date(2024, 2, 29))], "a_key long, b_key long, date_key date")
    a, b = (spark.createDataFrame([(k,) for k in keys], "key long") for keys in ((1, 2, None), (1, 2, 3)))
    calendar = spark.createDataFrame([(day,)], "date_key date")
    found = quality.foreign_key_violations(fact, {"a_key": (a, "key"), "b_key": (b, "key"), "date_key": (calendar, "date_key")})
    assert found.columns == ["fact_column", "key_value", "fact_rows"]
    assert _rows(found) == sorted([
        ("a_key", "3", 2), ("a_key", None, 1), ("b_key", "7", 2), ("b_key", None, 1), ("date_key", "2024-02-29", 1), ("date_key", None, 1)
    ], key=str)
    assert quality.foreign_key_violations(fact.limit(0), {"a_key": (a, "key")}).isEmpty()


def test_required_columns_left_empty(spark):
    one = spark.createDataFrame([(1, None, "x"), (2, None, None), (3, "b", "")], "id long, name string, code string")
    found = quality.not_null_violations({"one": (one, ["id", "name", "code"]), "two": (one.limit(0), ["id"])})
    assert _rows(found) == [("one", "code", 1), ("one", "name", 2)]


def test_values_longer_than_declared(spark):
    rows = [(1, "abc", None), (2, "abc   ", "é" * 6), (2, "abcdef", "é" * 7), (3, "abcd", "éé"), (None, "abcde", "")]
    table = spark.createDataFrame(rows, "id long, name string, code string")
    found = quality.length_violations({"t": (table, "id", {"name": 3, "code": 5})})
    assert _rows(found) == sorted([("t", "name", 2, 6, 3), ("t", "code", 2, 7, 5), ("t", "name", 3, 4, 3), ("t", "name", None, 5, 3)], key=str)
