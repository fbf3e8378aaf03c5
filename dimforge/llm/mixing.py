"""Mix sources to target token weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it, between 0 and 2. Among all rates
that give each source its target number of words, entropy balancing picks those nearest to 1. They
are exponentially tilted: a document of ``size`` words in a source with multiplier ``m`` has the
odds ``rate / (2 - rate) = exp(m * size / mean size)``. The multipliers maximise a concave dual
whose gradient, target minus words taken, is one sum over the documents of each source; a Newton
step for all sources at once is one grouped aggregate. From m = 0 the steps approach the solution
from one side, as the sum is concave above 0 and convex below.

Rates depend on source and size only, so all work but the last step runs on one row for each source
and size. Rates are then rounded into whole copies in such a way that a source's words stay near
its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.store import written
from dimforge.operators.ordering import with_index

#: The most copies of one document.
MOST = 2


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than space, tab, LF, VT, FF and CR; 0 for null."""
    # What remains is one mark for each run, so the words are counted without being built.
    marks = F.regexp_replace(F.col(text), r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """Words that each source should give: source, source_size, target.

    ``sizes`` has the columns source and size. Sources in code point order, null last, take the
    ``weights`` in turn and share ``share`` times all words by weight. No target exceeds ``MOST``
    times its source's size; the excess goes to the other sources by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_index(totals, [F.col("source").isNull(), F.col("source")], "place", start=0)
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = written(ranked.withColumn("weight", weight), "sources")
    limit = F.col("source_size") * float(MOST)
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * min(share, MOST)
    level, full = 0.0, -1
    while True:
        free = limit > F.col("weight") * level
        now = sources.agg(
            F.sum(F.when(free, F.col("weight"))).alias("weight"),
            F.sum(F.when(~free, limit)).alias("words"),
            F.count_if(~free).alias("full"),
        ).first()
        if now["full"] == full or not now["weight"]:
            break
        full, level = now["full"], (wanted - (now["words"] or 0.0)) / now["weight"]
    return sources.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def _rates(cells: DataFrame, most_steps: int = 60, near: float = 1e-6) -> DataFrame:
    """Add ``rate`` to the rows (source, size, docs, source_size, target, mean)."""
    tilt = F.col("size") / F.col("mean")
    chance = 1 / (1 + F.exp(-F.col("multiplier") * tilt))
    solved = cells.select("source", "source_size", "target").distinct().withColumn("multiplier", F.lit(0.0))
    for _ in range(most_steps):
        # A source that is to be taken MOST times whole, or not at all, has no finite multiplier.
        sums = (
            cells.select("source", "size", "docs", "mean")
            .join(solved.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source")
            .agg(
                F.first("source_size").alias("source_size"),
                F.first("target").alias("target"),
                F.first("multiplier").alias("multiplier"),
                F.sum(F.col("docs") * F.col("size") * MOST * chance).alias("words"),
                F.sum(F.col("docs") * F.col("size") * MOST * tilt * chance * (1 - chance)).alias("slope"),
            )
        )
        gap = F.col("target") - F.col("words")
        open_ = (
            (F.abs(gap) > near * F.col("source_size"))
            & (F.col("target") < F.col("source_size") * (MOST - near))
            & (F.col("slope") > 0)
        )
        solved = written(
            sums.withColumn("open", open_).select(
                "source", "source_size", "target", "open",
                F.when(open_, F.col("multiplier") + gap / F.col("slope")).otherwise(F.col("multiplier")).alias("multiplier"),
            ),
            "multipliers",
        )
        if solved.filter("open").isEmpty():
            break
        solved = solved.drop("open")
    rate = (
        F.when(F.col("size") == 0, F.lit(1.0))
        .when(F.col("target") >= F.col("source_size") * (MOST - near), F.lit(float(MOST)))
        .otherwise(MOST * chance)
    )
    found = solved.select(F.col("source").alias("of"), "multiplier")
    return cells.join(found, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate).drop("of", "multiplier")


def _rounded(cells: DataFrame, rounds: int = 4) -> DataFrame:
    """Add ``copies``, the whole number of copies that all documents of a row get together.

    Sums of rates are rounded along each source's sizes, which leaves an error of at most about its
    largest document; the rounds after that fill or cut the rest with ever smaller documents. The
    windows hold one row for each size of a source, however many documents it has.
    """
    by_size = Window.partitionBy("source").orderBy(F.desc("size"))
    along = by_size.rowsBetween(Window.unboundedPreceding, 0)
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source")
    upto = F.floor(F.sum(F.col("docs") * F.col("rate")).over(along) + 0.5)
    cells = cells.withColumn("upto", upto)
    copies = F.col("upto") - F.coalesce(F.lag("upto").over(by_size), F.lit(0))
    cells = cells.withColumn("copies", F.greatest(F.lit(0), F.least(F.col("docs") * MOST, copies)))
    for _ in range(rounds):
        cells = cells.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole))
        room = F.when(F.col("gap") > 0, F.col("docs") * MOST - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("gap"))
        cells = cells.withColumn("room", F.when(fits, room).otherwise(F.lit(0)))
        used = F.coalesce(F.sum(F.col("room") * F.col("size")).over(before), F.lit(0))
        cells = cells.withColumn("left", F.greatest(F.lit(0.0), F.abs("gap") - used))
        step = F.when(F.col("size") > 0, F.least(F.col("room"), F.floor(F.col("left") / F.col("size")))).otherwise(0)
        cells = cells.withColumn("copies", (F.col("copies") + F.signum("gap") * step).cast("long"))
    return cells.drop("upto", "gap", "room", "left")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, seed: int = 11
) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``docs`` needs doc_id, text and source. Null texts have size 0; a null source is a source of its
    own. Each row counts by itself, repeated rows and rows with null ids too. Which documents of
    equal source and size get one copy more is drawn by a seeded hash of doc_id, so reruns agree.
    An empty table gives an empty result. Documents without words get one copy.
    """
    sized = written(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    targets = source_targets(sized, weights, share).withColumnRenamed("source", "of")
    cells = (
        sized.groupBy("source", "size")
        .agg(F.count(F.lit(1)).alias("docs"))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
    )
    count = sized.groupBy(F.col("source").alias("of")).agg(F.greatest(F.avg("size"), F.lit(1e-9)).alias("mean"))
    cells = written(cells.join(count, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "cells")
    cells = written(_rounded(_rates(cells)), "copies")

    # Documents are numbered over the whole corpus, so that a size which very many documents of a
    # source share needs no task of its own. The first few of a cell get one copy more.
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    order = [F.col("source").isNull(), F.col("source"), F.col("size"), F.col("draw"), F.col("doc_id")]
    numbered = with_index(sized.withColumn("draw", draw), order, "number")
    begins = numbered.groupBy(F.col("source").alias("of"), F.col("size").alias("words")).agg(F.min("number").alias("begin"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("words"))
    cells = cells.join(begins, same).drop("source", "size")
    more = (F.col("number") - F.col("begin") < F.col("copies") % F.col("docs")).cast("int")
    return numbered.join(cells, same).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.floor(F.col("copies") / F.col("docs")) + more).cast("int").alias("copies"),
    )
