"""Conversations rebuilt from messages that quote one another.

The quote level of a line is its number of leading ``>`` marks. A passage is a run of lines, and its hash ignores case, white space and
empty lines. Passages of a message are its paragraphs, all its own words, and these together with what it quotes directly. A reply may repeat any of them: quotes
are often cut to a paragraph, lose the older quotes inside, or come from several messages. So every quoted passage is joined to the latest earlier message that
has it, and of these the parent is the one quoted at the lowest level, then in the longest passage, then the latest. Linked messages form a
conversation, in which each message keeps only its own words.

Equal messages are common ("thanks", a greeting), so the latest earlier one is found by sorting, not by pairing all that are equal.
Defined results: a message that quotes nothing known starts a conversation; null text is empty; rows without ``message_id`` are left
out, since nothing can be said about their order; rows that repeat a ``message_id`` count once; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sidelined.llm.words import small_slices
from sidelined.operators.ordering import with_position
from sidelined.sources.storage import write_scratch

MARKS = re.compile(r"(?:[ \t]*>)+[ \t]?")
ROWS_PER_STRETCH = 10_000
_PASSAGES = "array<struct<hash:long,level:int,length:int>>"
_PARSED = f"message_id long, role string, own_text string, passages {_PASSAGES}, quotes {_PASSAGES}, levels int"

Line = tuple[int, str]  # quote level and words


def _passage(lines: Iterable[Line], level: int) -> tuple[int, int, int]:
    """Hash, level and length of the words in ``lines``; a change of level counts, line breaks do not."""
    runs = [">" * (at - level) + " ".join(words for _, words in run) for at, run in groupby(lines, lambda x: x[0])]
    text = "\n".join(runs)
    return int.from_bytes(xxhash.xxh64_digest(text.encode()), "big", signed=True), level, len(text)


def _passages(lines: list[Line], level: int) -> set[tuple[int, int, int]]:
    """Paragraphs of ``lines`` at ``level`` or above, all words at ``level``, and these with what they quote directly."""
    found = {
        _passage(run, at)
        for (at, filled), run in groupby(lines, lambda x: (x[0], x[1] != ""))
        if filled and (at == level or at > level > 0)
    }
    own = [x for x in lines if x[0] == level and x[1]]
    if own:
        found |= {_passage(own, level), _passage([x for x in lines if x[0] <= level + 1 and x[1]], level)}
    return found


def read_message(text: str) -> tuple[str, list[tuple], list[tuple], int]:
    """Own words of a message, its passages, those it quotes, and its highest quote level."""
    lines, own = [], []
    for line in text.replace("\r\n", "\n").split("\n"):
        marks = MARKS.match(line)
        if marks:
            lines.append((marks[0].count(">"), " ".join(line[marks.end() :].lower().split())))
        else:
            own.append(line)
            lines.append((0, " ".join(line.lower().split())))
    quotes: set[tuple[int, int, int]] = set()
    for answer, run in groupby(lines, lambda x: x[0] == 0 and x[1] != ""):
        if not answer:  # what stands between two answers is quoted together
            quotes |= _passages(list(run), 1)
    return "\n".join(own).strip(" "), sorted(_passages(lines, 0)), sorted(quotes), max(level for level, _ in lines)


def parse_quotes(messages: DataFrame) -> DataFrame:
    """message_id, role, own_text (lines without marks), passages and quotes (hash, level, length), levels."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage = pa.struct([("hash", pa.int64()), ("level", pa.int32()), ("length", pa.int32())])
        for batch in small_slices(batches, "text"):
            own, passages, quotes, levels = zip(*[read_message(t or "") for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["message_id"],
                    batch["role"],
                    pa.array(own, pa.string()),
                    pa.array(passages, pa.list_(passage)),
                    pa.array(quotes, pa.list_(passage)),
                    pa.array(levels, pa.int32()),
                ],
                names=["message_id", "role", "own_text", "passages", "quotes", "levels"],
            )

    known = messages.select(F.col("message_id").cast("long"), "role", "text").where("message_id is not null")
    return known.mapInArrow(rows, _PARSED).dropDuplicates(["message_id"])


def link_replies(parsed: DataFrame) -> DataFrame:
    """message_id and parent_id of every message that quotes a passage of an earlier one."""
    originals = parsed.select("message_id", F.explode("passages.hash").alias("hash"), F.lit(True).alias("original"))
    quotes = parsed.select("message_id", F.explode("quotes").alias("quote"), F.lit(False).alias("original"))
    rows = originals.unionByName(quotes.select("*", "quote.*").drop("quote"), allowMissingColumns=True)
    placed = with_position(rows, [F.col("hash"), F.col("message_id"), F.col("original")], "place")
    placed = write_scratch(placed.withColumn("stretch", F.floor(F.col("place") / ROWS_PER_STRETCH)), "passages")

    # The latest original before each quote stands in its own stretch of the sorted rows or in an earlier one.
    original = F.when(F.col("original"), F.struct("hash", "message_id"))
    within = Window.partitionBy("stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy("stretch")
        .agg(F.max(F.when(F.col("original"), F.struct("place", "hash", "message_id"))).alias("last"))
        .select("stretch", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    )
    found = placed.withColumn("near", F.last(original, ignorenulls=True).over(within)).join(carried, "stretch")
    parent = F.coalesce("near", F.struct("carried.hash", "carried.message_id"))
    return (
        found.where("not original")
        .select("hash", "message_id", "level", "length", parent.alias("parent"))
        .where("parent.hash = hash and parent.message_id < message_id")
        .groupBy("message_id")
        .agg(F.max(F.struct(-F.col("level"), "length", "parent.message_id")).alias("best"))
        .select("message_id", F.col("best.message_id").alias("parent_id"))
    )


def first_messages(replies: DataFrame) -> DataFrame:
    """For every reply the message that its chain of parents leads to: message_id, first_id.

    Each step doubles how far back the replies point that have not arrived yet, so long chains take few steps and
    short ones are not read again.
    """
    live, arrived = replies.select("message_id", F.col("parent_id").alias("first_id")), None
    while True:
        known = live if arrived is None else arrived.unionByName(live)
        above = known.select(F.col("message_id").alias("first_id"), F.col("first_id").alias("above"))
        step = write_scratch(
            live.join(above, "first_id", "left").select(
                "message_id", F.coalesce("above", "first_id").alias("first_id"), F.col("above").isNotNull().alias("moved")
            ),
            "reply-chains",
        )
        ended = step.where("not moved").drop("moved")
        arrived = ended if arrived is None else arrived.unionByName(ended)
        live = step.where("moved").drop("moved")
        if live.isEmpty():
            return arrived


def build_conversations(messages: DataFrame) -> DataFrame:
    """One row per message: conversation (its first message), turn from 0 in order of reply, message_id, parent_id, role, text, levels."""
    parsed = write_scratch(parse_quotes(messages), "parsed-messages")
    replies = write_scratch(link_replies(parsed), "replies")
    rows = (
        parsed.join(replies, "message_id", "left")
        .join(first_messages(replies), "message_id", "left")
        .select(
            F.coalesce("first_id", "message_id").alias("conversation"),
            "message_id",
            "parent_id",
            "role",
            F.col("own_text").alias("text"),
            "levels",
        )
    )
    placed = with_position(rows, [F.col("conversation"), F.col("message_id")], "place")
    starts = placed.groupBy("conversation").agg(F.min("place").alias("start"))
    return placed.join(starts, "conversation").select(
        "conversation", (F.col("place") - F.col("start")).alias("turn"), "message_id", "parent_id", "role", "text", "levels"
    )
