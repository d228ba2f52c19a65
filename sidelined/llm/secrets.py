"""Scanning of text versions for secrets, with a ledger of what has been scanned.

Every version of every path is addressed by the SHA-256 of its content. The ledger holds which rules each content has
been scanned with and what they found, so a run scans only unseen pairs of content and rule version, once however many
paths hold the content. Findings of the current rule versions then join back to all paths; those of other versions stay in the ledger.

Spans are in characters (code points), end exclusive. Matches of a rule are leftmost and do not overlap; matches of different
rules may. Defined results: null text is empty; repeated rows each get their findings; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.llm.corpus import read_corpus
from sidelined.sources import storage

MASK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` (Java syntax) whose ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        least=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("service_token", 1, r"gh[opsru]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"),
)
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
_FOUND = "array<struct<start:int,end:int,kind:string,rule:string>>"
_LEDGER = "content string, rules array<string>, spans " + _FOUND


def _spans(text: Column, rule: Rule) -> Column:
    """Spans of one rule: what lies between matches, and the matches, add up to their places."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        found.alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"), F.lit(rule.id).alias("rule"))
        keep = F.length(part["value"]) >= rule.least
        spans = F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(parts, empty, add)["spans"]).otherwise(F.array().cast(_FOUND))


def scan_contents(texts: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Extend the ledger by what ``texts`` (content, text) hold that it lacks; return content and spans of all findings.

    Spans are sorted by start, then by the order of the rules.
    """
    spark = texts.sparkSession
    wanted = F.array(*[F.lit(r.id) for r in rules])
    unseen = texts.select("content", "text").dropDuplicates(["content"])
    if storage.exists(spark, ledger_dir):
        seen = spark.read.schema(_LEDGER).parquet(ledger_dir).groupBy("content")
        seen = seen.agg(F.flatten(F.collect_list("rules")).alias("seen"))
        missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        unseen = unseen.join(seen, "content", "left").withColumn("rules", missing).where(F.size("rules") > 0)
    else:
        unseen = unseen.withColumn("rules", wanted)
    spans = [
        F.when(F.array_contains("rules", r.id), _spans(F.col("text"), r)).otherwise(F.array().cast(_FOUND)) for r in rules
    ]
    unseen.select("content", "rules", F.concat(*spans).alias("spans")).write.mode("append").parquet(ledger_dir)

    # Ledgers written before spans had their rule still tell it by the rules of the row.
    by_kind = F.get(F.filter("rules", lambda r: F.startswith(r, F.concat("span.kind", F.lit("@")))), F.lit(0))
    rank = F.array_position(wanted, F.coalesce("span.rule", by_kind)).cast("int") - 1
    return (
        spark.read.schema(_LEDGER)
        .parquet(ledger_dir)
        .where(F.size("spans") > 0)
        .select("content", "rules", F.explode("spans").alias("span"))
        .select("content", F.struct("span.start", rank.alias("rank"), "span.end", "span.kind").alias("span"))
        .where("span.rank >= 0")
        .groupBy("content")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _with_content(rows: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return rows.withColumns({"text": text, "content": F.sha2(text, 256)})


def scan_versions(versions: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks of ``versions`` (path, text); return path, content and spans for each row."""
    versions = _with_content(versions.select("path", "text"))
    findings = scan_contents(versions, ledger_dir, rules)
    return versions.select("path", "content").join(findings, "content", "left").select(
        "path", "content", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")
    )


def mask_secrets(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` masked."""
    rows = _with_content(docs.select("text", F.struct("*").alias("row")))
    findings = scan_contents(rows, ledger_dir, rules)
    masked = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(mask_spans(F.col("text"), F.col("spans")))
    return rows.join(findings.hint("merge"), "content", "left").select(
        *[masked.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by a mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(MASK))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(spans, start, add)
    masked = F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed by place."""
    docs = read_corpus(spark, tables_dir).select(F.col("doc_id").cast("long").alias("path"), "text")
    found = scan_versions(docs, storage.scratch_path(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("path").alias("doc_id"),
        *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
