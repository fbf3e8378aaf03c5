"""Find registrations of the same person that differ slightly, with match weights learnt from the data.

Registrations are compared only within blocks that share a phone, an identity number, a date of birth with initials, or
the beginnings of both names in either order. Large blocks are split by more fields. Each pair is reduced to
how far names, date of birth, identity number and phone agree. How much each agreement says is learnt
without known matches, by expectation maximisation over the counts of these patterns: the counts are all
that the driver gets. Pairs that match with enough probability are linked, and linked groups are persons.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.session import checkpoint_dir

FIELDS = ["first_name", "last_name", "date_of_birth", "national_id_number", "phone_number"]
#: How many levels each comparison has; level 0 says that nothing agrees, and null that a value is missing.
LEVELS = {"names": 4, "birth": 3, "identity": 2, "phone": 2}


def _normal(field: str) -> Column:
    """The value as text, case and outer spaces aside; empty text is missing."""
    text = F.lower(F.trim(F.col(field).cast("string")))
    return F.when(text != "", text)


def _blocks(people: DataFrame, largest: int) -> DataFrame:
    """Each registration with the blocks it is compared in: block, node and its fields as ``who``."""
    first, last, birth, identity, phone = (F.col(f) for f in FIELDS)
    starts = lambda n: F.concat_ws("|", F.array_sort(F.array(*(F.coalesce(F.left(x, F.lit(n)), F.lit("")) for x in (first, last)))))
    keys = [phone, identity, F.concat(birth, F.lit("|"), starts(1)), F.when(first.isNotNull(), starts(4))]
    keyed = people.select("node", F.struct(*FIELDS).alias("who"), F.posexplode(F.array(*keys)).alias("kind", "key")).filter("key is not null")
    keyed = keyed.withColumn("block", F.xxhash64("kind", "key"))
    for more in (["who.date_of_birth"], ["who.phone_number", "who.last_name"]):
        large = keyed.groupBy("block").count().filter(F.col("count") > largest).select("block", F.lit(True).alias("large"))
        split = F.when(F.col("large"), F.xxhash64("block", *more)).otherwise(F.col("block"))
        keyed = keyed.join(large, "block", "left").withColumn("block", split).drop("large")
    return keyed.select("block", "node", "who")


def _candidates(blocks: DataFrame, largest: int) -> DataFrame:
    """Pairs of registrations to compare, each once: a, b, who_a, who_b.

    Rows of a block that is still large agree in nearly everything, so each meets only the block's first.
    """
    heads = blocks.groupBy("block").agg(F.count("node").alias("size"), F.min(F.struct("node", "who")).alias("head"))
    sized = blocks.join(heads.filter("size > 1"), "block").withColumnsRenamed({"node": "a", "who": "who_a"})
    small = sized.filter(F.col("size") <= largest)
    met = small.join(small.select("block", F.col("a").alias("b"), F.col("who_a").alias("who_b")), "block").filter("a < b")
    rest = sized.filter(F.col("size") > largest).select("a", F.col("head.node").alias("b"), "who_a", F.col("head.who").alias("who_b"))
    return met.select("a", "b", "who_a", "who_b").unionByName(rest.filter("a <> b")).dropDuplicates(["a", "b"])


def _patterns(a: str, b: str) -> list[Column]:
    """How far two registrations agree, one level for each entry of ``LEVELS``."""
    of = lambda side, field: F.col(f"{side}.{field}")
    names = lambda side: F.concat_ws(" ", F.array_sort(F.array(*(F.coalesce(of(side, f), F.lit("")) for f in FIELDS[:2]))))
    one = (of(a, "first_name") == of(b, "first_name")) | (of(a, "last_name") == of(b, "last_name"))
    near = F.levenshtein(names(a), names(b), 2) >= 0
    apart = F.abs(F.datediff(of(a, "date_of_birth").cast("date"), of(b, "date_of_birth").cast("date")))
    same = lambda field: (of(a, field) == of(b, field)).cast("int")
    return [
        F.when(names(a) == names(b), 3).when(near, 2).when(one, 1).otherwise(0).alias("names"),
        F.when(apart == 0, 2).when(apart <= 1, 1).when(apart.isNotNull(), 0).alias("birth"),
        same("national_id_number").alias("identity"), same("phone_number").alias("phone"),
    ]


def match_probabilities(patterns: list[tuple[int | None, ...]], counts: list[int], rounds: int = 100) -> np.ndarray:
    """The probability that pairs of each pattern are matches, by expectation maximisation.

    Comparisons count as independent among matches and among others; missing ones say nothing.
    """
    weight = np.array(counts, float)
    held = [np.array([[p[i] == level for level in range(n)] for p in patterns], float).reshape(-1, n) for i, n in enumerate(LEVELS.values())]
    # To begin with, matches mostly agree and others mostly don't.
    matches = [np.linspace(1, 9, n) / np.linspace(1, 9, n).sum() for n in LEVELS.values()]
    others = [m[::-1] for m in matches]
    share, found = 0.2, np.zeros(len(patterns))
    for _ in range(rounds):
        log = [sum(h @ np.log(p) for h, p in zip(held, side)) for side in (matches, others)]
        found = 1 / (1 + np.exp(np.clip(log[1] + np.log1p(-share) - log[0] - np.log(share), -500, 500)))
        share = float(np.clip((found @ weight) / max(weight.sum(), 1), 1e-6, 1 - 1e-6))
        for side, own in ((matches, found * weight), (others, (1 - found) * weight)):
            side[:] = [(own @ h + 0.1) / (own @ h + 0.1).sum() for h in held]
    return found


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each of ``nodes`` (node) with the smallest node that ``links`` (a, b) lead to: node, label.

    Labels spread to neighbours, and each node then takes its label's own label, which halves the way.
    """
    checkpoint_dir(nodes.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        offered = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("offer"))
        spread = labels.join(offered, F.col("node") == F.col("a"), "left").select("node", F.least("label", "offer").alias("now"), F.col("label").alias("old"))
        further = spread.select(F.col("node").alias("now"), F.col("now").alias("next"))
        spread = spread.join(further, "now").select("node", F.least("now", "next").alias("label"), "old").checkpoint(eager=True)
        labels = spread.select("node", "label")
        if spread.filter("label <> old").isEmpty():
            return labels


def same_person(registrations: DataFrame, least: float = 0.9, largest: int = 200) -> DataFrame:
    """``registrations`` with person_id: equal for rows taken as the same person.

    Only ``FIELDS`` are looked at. Rows equal in all of them are one person; a person's id is a hash of
    one of its rows, so it does not depend on the order of rows. ``least`` is the match probability from
    which pairs are linked, ``largest`` the size from which a block is split.
    """
    checkpoint_dir(registrations.sparkSession)
    parts = [x for f in FIELDS for x in (_normal(f), _normal(f).isNull())]
    rows = registrations.withColumn("person_node", F.xxhash64(*parts))
    people = rows.select(F.col("person_node").alias("node"), *(_normal(f).alias(f) for f in FIELDS)).dropDuplicates(["node"]).checkpoint(eager=True)
    blocks = _blocks(people, largest).checkpoint(eager=True)
    pairs = _candidates(blocks, largest).select("a", "b", *_patterns("who_a", "who_b")).checkpoint(eager=True)
    seen = pairs.groupBy(*LEVELS).count().collect()
    chances = match_probabilities([tuple(r)[:-1] for r in seen], [r["count"] for r in seen])
    good = [reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(r[c])) for c in LEVELS)) for r, p in zip(seen, chances) if p >= least]
    links = pairs.filter(reduce(Column.__or__, good, F.lit(False)))
    found = linked_groups(people, links).withColumnsRenamed({"node": "person_node", "label": "person_id"})
    return rows.join(found, "person_node").select(*registrations.columns, "person_id")
