"""Persons registered under several ids, found in made-up registrations with planted changes."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from dimforge.operators import linkage

SCHEMA = "id long, first_name string, last_name string, date_of_birth date, national_id_number string, phone_number string, node string"


def _people(n, phone=None):
    # Names, numbers and dates are made up for the test.
    draw = random.Random(7)
    name = lambda: "".join(draw.choices(["ba", "lo", "ri", "mek", "tus", "ona", "vi", "zer", "gan", "hul"], k=draw.randint(3, 5))).title()
    day = lambda: dt.date(1950, 1, 1) + dt.timedelta(draw.randrange(18_000))
    return [(i, name(), name(), day(), f"{draw.randrange(10**12)}", phone if phone and i % 3 == 0 else f"07{draw.randrange(10**8)}", "x") for i in range(n)]


def _changed(row, turn):
    i, first, last, day, _, phone, node = row
    return (i + 10_000, *[(last, first, day), (f" {first.upper()}", last[:-1], day), (first, last, day), (first, last, day + dt.timedelta(1))][turn], None, None if turn == 2 else phone, node)


def test_changed_registrations_are_one_person(spark):
    people = _people(1200)
    rows = people + [_changed(r, i % 4) for i, r in enumerate(people[:200])] + [people[5], (20_000, None, "Solo", None, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = linkage.same_person(table).collect()
    assert len(found) == len(rows)
    person = {r.id: r.person_id for r in found}
    assert sum(person[i] == person[i + 10_000] for i in range(200)) >= 190
    groups = defaultdict(set)
    for i, p in person.items():
        groups[p].add(i % 10_000)
    pairs = [pair for ids in groups.values() for pair in combinations(ids, 2)]
    assert len(pairs) <= 20  # different persons that were taken as one
    assert {r.id: r.person_id for r in linkage.same_person(table.orderBy("phone_number").repartition(3)).collect()} == person
    assert linkage.same_person(table.limit(0)).count() == 0


def test_a_phone_that_a_third_shares_makes_no_person_and_no_mass_of_pairs(spark):
    rows = _people(3000, phone="0700")
    table = spark.createDataFrame(rows, SCHEMA)
    people = table.select(linkage.F.col("id").alias("node"), *(linkage._normal(f).alias(f) for f in linkage.FIELDS))
    assert linkage._candidates(linkage._blocks(people, 50), 50).count() < 1000 * 50
    assert len({r.person_id for r in linkage.same_person(table, largest=50).collect()}) > 2950


def test_groups_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)]
    nodes = spark.createDataFrame([(i,) for i in [*range(61), *range(100, 140), 500]], "node long")
    found = {r.node: r.label for r in linkage.linked_groups(nodes, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 500: 500}
