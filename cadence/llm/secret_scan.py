"""Secrets in every version of a text, found once for each content and rule version.

A ledger keeps one row for each content (by its SHA-256) and version of the
rules: the spans found, or none. A scan adds the contents that the ledger lacks
for its rules, then joins the findings back to every row with that content.
Scanning the same table again, or a later state of it, reads only what is new.

Spans are code points, end exclusive. They come from two views of the same
matches: the matched strings, and the pieces of text between them, whose
lengths add up to the positions. All of it is column expressions.

A null text counts as empty. Rows may repeat and ids may be null; each comes
back with the findings of its content. An empty table gives an empty result.
Extra columns are never looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.common import written
from cadence.sources.files import path_exists

LEDGER = "blob binary, rules string, spans array<struct<start:int,rank:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` code points are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
)
VERSION = "1"


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(blob, spans)`` for every row of ``(blob, text)``."""
    hits = F.array(*(F.struct(F.lit(i).alias("rank"), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)).alias("found"))
                     for i, r in enumerate(rules)))
    some = blobs.select("blob", "text", F.explode_outer(F.filter(hits, lambda h: F.size(h.found) > 0)).alias("h"))
    gaps, values = F.array().cast("array<string>"), F.col("h.found")
    for i, r in enumerate(rules):
        here = F.col("h.rank") == i
        gaps = F.when(here, F.split("text", r.pattern, -1)).otherwise(gaps)
        if r.group:
            values = F.when(here, F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group))).otherwise(values)
    least = F.element_at(F.array(*(F.lit(r.least) for r in rules)), F.col("h.rank") + 1)
    # Zipping cuts each text once; a lookup by position would cut it again for every match.
    # A text has one more gap than matches; the last one is not needed.
    sizes = F.zip_with(F.col("h.found"), F.slice(gaps, F.lit(1), F.size("h.found")), lambda m, g: F.struct(
        F.length(m).alias("long"), F.length(g).alias("gap")))
    sizes = F.zip_with(sizes, values, lambda s, v: F.struct(
        s["long"].alias("long"), s["gap"].alias("gap"), (F.length(v) >= least).alias("kept")))
    matches = some.select("blob", F.col("h.rank").alias("rank"), F.posexplode_outer(
        F.when(F.col("h").isNotNull(), sizes)).alias("at", "m"))
    # Rows that repeat both id and text are scanned together; their equal matches count once.
    matches = matches.distinct()
    so_far = Window.partitionBy("blob", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = matches.withColumn("end", F.sum(F.col("m.gap") + F.col("m.long")).over(so_far).cast("int"))
    span = F.when(F.col("m.kept"), F.struct((F.col("end") - F.col("m.long")).alias("start"), "rank", "end"))
    return placed.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def scan_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES, version: str = VERSION) -> DataFrame:
    """``(id, blob, spans)`` for every row of ``docs``, after bringing the ledger up to date.

    ``ledger`` is a folder that all executors share; it is made when missing
    and only ever added to. ``version`` names the rules and must change with
    them. A span's ``rank`` is the position of its rule.
    """
    spark = docs.sparkSession
    paths = written(docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("blob")), "blobs")
    unseen = paths.groupBy("blob").agg(F.min("id").alias("holder"))
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version).select("blob")
        unseen = unseen.join(seen, "blob", "left_anti")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    blobs = texts.join(unseen, F.col("id").eqNullSafe(F.col("holder")) & (F.col("content") == F.col("blob")))
    found = _scan(blobs.select("blob", "text"), rules)
    found.select("blob", F.lit(version).alias("rules"), "spans").write.mode("append").parquet(ledger)
    findings = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
    return paths.join(findings.select("blob", "spans"), "blob", "left").select(
        F.col("id").alias(id_col), "blob", F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,end:int>>")).alias("spans"))


def span_count(spans: Column, rank: int) -> Column:
    """Number of spans that the rule at position ``rank`` found."""
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("bigint")


def spans_text(spans, rules: tuple[Rule, ...] = RULES):
    """Spans as ``kind:start:end``, comma-joined in order of start, then rule."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s.rank + 1), s.start, s.end)), ",")


def mask_secrets(docs: DataFrame, ledger: str, text_col: str = "text", id_col: str = "doc_id", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mask`` in place of every secret; texts without any, and all other columns, stay as they are."""
    found = scan_secrets(docs, ledger, id_col, text_col).where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("spans"))
    text = F.col("doc").getField(text_col)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate("spans", start, lambda a, s: F.when(s.end <= a.at, a).otherwise(F.struct(
        F.when(s.start < a.at, a.text).otherwise(F.concat(a.text, F.substring(text, a.at + 1, s.start - a.at), F.lit(mask))).alias("text"),
        s.end.alias("at"))), lambda a: F.concat(a.text, F.substring(text, a.at + 1, F.length(text))))
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.withColumn("blob", F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))).join(found, "blob", "left")
    return rows.select(F.when(F.col("spans").isNull(), F.col("doc")).otherwise(
        F.col("doc").withField(text_col, masked)).alias("doc")).select("doc.*")
