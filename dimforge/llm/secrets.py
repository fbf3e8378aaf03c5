"""Find secrets in a corpus of versioned texts with an incremental blob ledger.

Texts are addressed by content (SHA-256), so a text that many paths or versions share is one blob.
A ledger keeps which rule, in which version, has scanned which blob, with the spans it found. A scan
reads only blobs that lack an entry for a current rule, adds their entries to the ledger, and joins
the findings back to every document that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.store import written


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates, leftmost and without overlap; those whose ``group`` is shorter
    than ``least`` characters are dropped. Raise ``version`` whenever anything else changes."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)

LEDGER = "blob binary, kind string, version int, spans array<struct<start:int,end:int>>"


def _parts(text: Column, rule: Rule) -> Column:
    """The text up to the end of each match: characters before the match, in it, and whether it counts."""
    pattern = F.lit(rule.pattern)
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m))
    good = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.length(m) >= rule.least)
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap))
    return F.when(text.rlike(rule.pattern), F.arrays_zip(gaps.alias("gap"), found.alias("match"), good.alias("good")))


def scan_blobs(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries for the texts of ``docs`` that ``ledger`` lacks: blob, kind, version, spans."""
    blobs = docs.select(blob_address().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    current = F.array(*[F.concat_ws(":", F.lit(r.kind), F.lit(r.version)) for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("done", F.array().cast("array<string>"))
    else:
        done = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("done"))
        blobs = blobs.join(done, "blob", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
        blobs = blobs.filter(F.size(F.array_except(current, "done")) > 0)
    unseen = blobs.dropDuplicates(["blob"])
    entries = F.array(
        *[
            F.when(
                ~F.array_contains("done", f"{r.kind}:{r.version}"),
                F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _parts(F.col("text"), r).alias("parts")),
            )
            for r in rules
        ]
    )
    # Places are sums over the parts before. A window takes them in one pass, however many matches a text has.
    parts = unseen.select("blob", F.explode(entries).alias("entry")).filter("entry is not null").select("blob", "entry.*")
    parts = parts.select("blob", "kind", "version", F.posexplode_outer("parts").alias("number", "part")).select("*", "part.*")
    so_far = Window.partitionBy("blob", "kind", "version").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum(F.col("gap") + F.coalesce("match", F.lit(0))).over(so_far).cast("int"))
    span = F.when(F.col("good"), F.struct((F.col("end") - F.col("match")).alias("start"), "end"))
    return placed.groupBy("blob", "kind", "version").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def blob_address(text: str = "text") -> Column:
    """The content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_secrets(
    docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Scan ``docs`` (doc_id, text) and return the findings of each row and the ledger's new entries.

    Findings: doc_id and ``findings``, an array of (start, end, kind) in text order, rules in their
    given order at equal starts; empty where nothing was found. Append the new entries to the ledger
    of the next call, which then reads only texts not seen before or rules with a new version. Every
    row of ``docs`` has one result, repeated rows and null ids included; null texts are empty.
    """
    new = written(scan_blobs(docs, ledger, rules), "ledger")
    known = new if ledger is None else ledger.select(*new.columns).unionByName(new)
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    version = F.create_map(*[x for r in rules for x in (F.lit(r.kind), F.lit(r.version))])
    found = (
        known.filter((F.col("version") == version[F.col("kind")]) & (F.size("spans") > 0))
        .select("blob", F.explode("spans").alias("span"), rank[F.col("kind")].alias("rank"), "kind")
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("span.start", "rank", "span.end", "kind"))).alias("findings"))
        .select("blob", F.transform("findings", lambda x: F.struct(x["start"], x["end"], x["kind"])).alias("findings"))
    )
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return (
        docs.select("doc_id", blob_address().alias("blob"))
        .join(found, "blob", "left")
        .select("doc_id", F.coalesce("findings", none).alias("findings")),
        new,
    )
