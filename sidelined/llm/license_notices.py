"""Licence notices in documents, found by an exact set-similarity join with template wordings.

A text is cut into overlapping blocks of words, long enough that any copy of a template lies whole in one of them. A block
matches a template if it contains a given share of the template's distinct words. Words are ordered by how often they occur in
the corpus, rare ones first. To share ``need`` words, a template and a block must already share one among the first
``size - need + 1`` of each, so only those are joined. Blocks with too few template words, and pairs whose first
common word leaves too few behind it, are ruled out before the words are compared. No matching block is lost.

All of it is DataFrame functions. Blocks are built only for texts that hold a template's rare words.

Defined results: null text has no words; repeated rows, and rows that share or lack a ``doc_id``, are each judged by their own
text; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.llm.corpus import read_corpus
from sidelined.llm.license_templates import GRANTS, NOTICES, PHRASES

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINED = 0.8
#: Lengths of templates in words; blocks are twice as long and start after each such length.
SPANS = (16, 128)
NO_ID = -(1 << 63)


def _words(text: Column) -> Column:
    """Lower-case words. The Kelvin sign is masked: it alone among other letters has its lower case in a-z."""
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\ufffd")))
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _keyed_words(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_key"),
        F.xxhash64("text").alias("text_key"),
        _words(F.col("text")).alias("words"),
    )


def _template_words(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]


def matching_blocks(docs: DataFrame, templates: Sequence[tuple[str, str]], contained: float = CONTAINED) -> DataFrame:
    """Every block that holds at least ``contained`` of the distinct words of a template (label, text).

    Columns: doc_key, text_key, label, first_word and last_word (the outer template words of the block), containment.
    """
    spark = docs.sparkSession
    rows = []  # span, label, distinct words
    for label, text in templates:
        words = _template_words(text)
        if not 0 < len(words) <= max(SPANS):
            raise ValueError(f"a template needs 1 to {max(SPANS)} words: {text!r}")
        rows.append((min(s for s in SPANS if s >= len(words)), label, set(words)))

    texts = _keyed_words(docs)
    # One row per template word, so both the join side and the counts are as small as the templates.
    known = spark.createDataFrame(sorted({(w,) for _, _, words in rows for w in words}), "word string")
    counts = texts.select(F.explode("words").alias("word")).join(F.broadcast(known), "word").groupBy("word").count()
    seen = {r["word"]: r["count"] for r in counts.collect()}
    ordered = sorted({w for _, _, words in rows for w in words}, key=lambda w: (seen.get(w, 0), w))
    rank = {w: i for i, w in enumerate(ordered)}

    ranks, prefixes, rare = set(), [], set()
    for span, label, words in rows:
        members = sorted(rank[w] for w in words)
        need = math.ceil(contained * len(members) - 1e-9)
        ranks |= {(ordered[r], span, r) for r in members}
        for place, r in enumerate(members[: len(members) - need + 1]):
            prefixes.append((span, r, label, place, members, need))
            rare.add(ordered[r])
    ranks = spark.createDataFrame(sorted(ranks), "word string, span int, rank int")
    prefixes = spark.createDataFrame(
        prefixes, "span int, rank int, label string, place int, members array<int>, need int"
    )

    block = F.floor(F.col("at") / F.col("span"))
    blocks = (
        texts.where(F.arrays_overlap("words", F.array(*[F.lit(w) for w in sorted(rare)])))
        .select("doc_key", "text_key", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(ranks), "word")
        .withColumn("block", F.explode(F.array(block - 1, block)))
        .where("block >= 0")
        .groupBy("doc_key", "text_key", "span", "block")
        .agg(
            F.array_sort(F.collect_set("rank")).alias("found"), F.min("at").alias("first_word"), F.max("at").alias("last_word")
        )
    )
    n_found, n_members = F.size("found"), F.size("members")
    after = F.least(n_members - F.col("place"), n_found - F.col("found_place"))
    return (
        blocks.select("*", F.posexplode("found").alias("found_place", "rank"))
        .join(F.broadcast(prefixes), ["span", "rank"])
        .where((n_found >= F.col("need")) & (F.col("found_place") <= n_found - F.col("need")) & (after >= F.col("need")))
        .withColumn("common", F.size(F.array_intersect("members", "found")))
        .where("common >= need")
        .select(
            "doc_key", "text_key", "label", "first_word", "last_word", (F.col("common") / n_members).alias("containment")
        )
        .distinct()
    )


def _places(words: Column, count: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand side by side."""
    parts = phrase.split(" ")
    return F.filter(
        F.sequence(F.lit(0), count - 1),
        lambda i: reduce(and_, [F.coalesce(F.get(words, i + k) == w, F.lit(False)) for k, w in enumerate(parts)]),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = (*GRANTS, *NOTICES),
    phrases: Mapping[str, str] = PHRASES,
    contained: float = CONTAINED,
) -> DataFrame:
    """One row per document with the licences it names and the notices it holds.

    ``phrases`` maps licence phrases to labels. Columns: doc_id, n_words, n_base (places of phrases), first_word and last_word
    (their smallest and largest start), base_labels, labels (of phrases and templates), score (highest containment).
    """
    notices = (
        matching_blocks(docs, templates, contained)
        .groupBy("doc_key", "text_key")
        .agg(F.collect_set("label").alias("found"), F.max("containment").alias("score"))
    )
    words, count = F.col("words"), F.col("n_words")
    last_parts = [p.split(" ")[-1] for p in phrases]
    may_hold = F.arrays_overlap(words, F.array(*[F.lit(w) for w in sorted(set(last_parts))]))
    nowhere = F.array().cast("array<int>")
    places = F.array(*[F.when(may_hold, _places(words, count, p)).otherwise(nowhere) for p in phrases])
    named = (
        _keyed_words(docs.select("doc_id", "text"))
        .withColumn("n_words", F.size("words").cast("long"))
        .select("doc_key", "text_key", "n_words", places.alias("places"))
        .withColumn("starts", F.flatten("places"))
    )
    labels = F.array(*[F.when(F.size(F.get("places", F.lit(k))) > 0, F.lit(v)) for k, v in enumerate(phrases.values())])
    base = F.array_sort(F.array_distinct(F.array_compact(labels)))
    found = F.coalesce("found", F.array().cast("array<string>"))
    return (
        named.withColumn("base", base)
        .join(notices, ["doc_key", "text_key"], "left")
        .select(
            F.when(F.col("doc_key") != NO_ID, F.col("doc_key")).alias("doc_id"),
            "n_words",
            F.size("starts").cast("long").alias("n_base"),
            F.array_min("starts").cast("long").alias("first_word"),
            F.array_max("starts").cast("long").alias("last_word"),
            F.array_join("base", ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("base", found)), ",").alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named or attached in every document."""
    return scan_licenses(read_corpus(spark, tables_dir))
