"""Phrases whose words keep company more often than chance, by the stripes pattern.

Every phrase of up to four words keys a stripe: a counter of the words that follow it. Workers build stripes for the texts they hold,
and Spark brings equal prefixes together and adds their stripes up, word by word. One stripe then gives the counts of all longer
phrases that start with its prefix, the prefix's own total, and the highest count of a phrase that contains it.

The stripes are built length by length. A phrase is only as frequent as its parts, so words behind a rare prefix, or that end a
rare phrase, are not told apart but counted together. Frequent phrases are known to the workers as set bits in a table of bounded
size; a bit set by chance costs a little work and changes no result. Stripes of the few very frequent prefixes are cut into
parts by the word that follows. Words and phrases travel as 64-bit hashes.

Defined results: null text has no words; a null language is ``und``; repeated rows count as often as they occur; ``doc_id`` and other
columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sidelined.llm.corpus import read_corpus
from sidelined.llm.words import BYTE_VALUES, lower_ascii, mix, run_hashes, small_slices, text_bytes
from sidelined.sources.storage import write_scratch

LONGEST = 5
MIN_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
#: Bits of the table of frequent phrases: 16 for each, up to 32 MB in all.
BITS_PER_PHRASE, MOST_BITS = 16, 1 << 28
#: A prefix that holds more than one in so many of all places has its stripe cut in parts, so there are no more such prefixes.
HOT_SHARE = 1000
PART_BITS = 6
HELD_PLACES = 2_000_000

_GAP = np.zeros(256, dtype=np.uint8)
_GAP[[0x20, 0x09]] = 1
_GAP[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2
_STEP = np.uint64(0xD6E8FEB86659FD93)
OTHER = np.uint64(0)  # stands for the end of a piece and for words that no frequent phrase has here


def longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of the phrase that ``word`` makes of ``prefix``."""
    return mix(prefix * _STEP + word)


class Pieces:
    """The words of a batch, with the piece of text and the language that hold each."""

    def __init__(self, batch: pa.RecordBatch):
        data, at = text_bytes(batch["text"])
        self.data = lower_ascii(data)
        gap = _GAP[self.data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = gap == 0
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[at] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.hashes = run_hashes(BYTE_VALUES[self.data], self.starts, self.ends)
        text = np.repeat(np.arange(len(at) - 1), np.diff(np.searchsorted(self.starts, at)))
        self.piece = np.cumsum(gap == 2)[self.starts] + text  # both only grow, so equal sums mean the same piece
        names = batch["lang"].fill_null(NO_LANGUAGE).dictionary_encode()
        self.languages = names.dictionary.to_pylist()
        self.language = names.indices.to_numpy()[text]
        keys = [zlib.crc32(x.encode()) + 1 for x in self.languages]
        self.roots = mix(np.array(keys, dtype=np.uint64))[self.language]

    def words(self, at: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode() for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist())]


def _combined(prefix: np.ndarray, word: np.ndarray, n: np.ndarray, whole: bool) -> tuple[np.ndarray, ...]:
    """Add up equal entries and sort them by prefix and word. Unless ``whole``, a few may stay apart, which is faster."""
    order = np.lexsort((word, prefix)) if whole else np.argsort(prefix >> np.uint64(32) << np.uint64(32) | word >> np.uint64(32))
    prefix, word = prefix[order], word[order]
    new = np.flatnonzero(np.r_[True, (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1])][: len(order)])
    return prefix[new], word[new], np.add.reduceat(n[order], new) if len(new) else n[:0], order[new]


def _bounds(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start, and the end."""
    change = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.r_[0, np.flatnonzero(change) + 1, len(keys[0])].astype(np.int32)


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))


def _stripes(prefix: np.ndarray, word: np.ndarray, n: np.ndarray, hot: np.ndarray) -> pa.RecordBatch:
    prefix, word, n, _ = _combined(prefix, word, n, False)
    part = np.where(np.isin(prefix, hot), word >> np.uint64(64 - PART_BITS), 0).astype(np.int32)
    bounds = _bounds(prefix, part)
    return pa.RecordBatch.from_arrays(
        [pa.array(prefix[bounds[:-1]].view(np.int64)), pa.array(part[bounds[:-1]]), _lists(bounds, word), _lists(bounds, n)],
        names=["prefix", "part", "word", "n"],
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the empty phrase of each language, one row for each word since the words' texts are needed."""
    for batch in small_slices(batches, "text", 8 << 20):
        pieces = Pieces(batch)
        root, word, n, at = _combined(pieces.roots, pieces.hashes, np.ones(len(pieces.hashes), dtype=np.int64), False)
        names = pa.array(pieces.languages, pa.string()).take(pa.array(pieces.language[at]))
        yield pa.RecordBatch.from_arrays(
            [names, pa.array(pieces.words(at), pa.string()), *(pa.array(x.view(np.int64)) for x in (word, longer(root, word), n))],
            names=["lang", "text", "word", "phrase", "n"],
        )


def _count_next_words(length: int, frequent, hot: np.ndarray):
    """Stripes of the frequent phrases of ``length`` words."""

    def places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        pieces, bits = Pieces(batch), frequent.value
        n = len(pieces.hashes) - length + 1
        if n <= 0:
            return np.zeros((2, 0), dtype=np.uint64)
        keys = pieces.roots[:n]
        for k in range(length):
            keys = longer(keys, pieces.hashes[k : k + n])
        bit = keys & np.uint64(8 * len(bits) - 1)
        known = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        known &= pieces.piece[:n] == pieces.piece[length - 1 :]
        followed = np.zeros(n, dtype=bool)
        followed[:-1] = known[1:] & (pieces.piece[: n - 1] == pieces.piece[length:])
        word = np.full(n, OTHER)
        word[:-1] = np.where(followed[:-1], pieces.hashes[length:], OTHER)
        return keys[known], word[known]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_slices(batches, "text"):
            held.append(places(batch))
            size += len(held[-1][0])
            if size >= HELD_PLACES:
                yield _stripes(*map(np.concatenate, zip(*held)), np.ones(size, dtype=np.int64), hot)
                held, size = [], 0
        if size:
            yield _stripes(*map(np.concatenate, zip(*held)), np.ones(size, dtype=np.int64), hot)

    return rows


def _merge_stripes(min_count: int):
    """Add up stripes that come sorted by prefix and part; keep the counts of frequent phrases, and each stripe's total."""

    def merged(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        return _combined(*map(np.concatenate, zip(*held)), True)[:3]

    def finished(prefix: np.ndarray, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        starts = _bounds(prefix)
        kept = (n >= min_count) & (word != OTHER)
        bounds = np.r_[0, np.cumsum(kept)][starts].astype(np.int32)
        lists = [_lists(bounds, x[kept]) for x in (word, longer(prefix, word), n)]
        return pa.RecordBatch.from_arrays(
            [pa.array(prefix[starts[:-1]].view(np.int64)), pa.array(np.add.reduceat(n, starts[:-1])), *lists],
            names=["prefix", "total", "word", "phrase", "n"],
        )

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            times = batch["word"].value_lengths().to_numpy()
            prefix = np.repeat(batch["prefix"].to_numpy().view(np.uint64), times)
            held.append((prefix, batch["word"].flatten().to_numpy().view(np.uint64), batch["n"].flatten().to_numpy()))
            size += len(prefix)
            if size >= HELD_PLACES:
                last = prefix[-1]  # its stripe may go on in the next batch
                whole = merged(held)
                done = whole[0] != last
                if done.any():
                    yield finished(*(x[done] for x in whole))
                held = [tuple(x[~done] for x in whole)]
                size = len(held[0][0])
        if size:
            yield finished(*merged(held))

    return rows


def _bit_table(phrases: DataFrame, count: int) -> np.ndarray:
    """A table in which the bit of every phrase key is set."""
    size = min(MOST_BITS, 1 << max(15, math.ceil(math.log2(BITS_PER_PHRASE * count + 1))))
    place = F.col("phrase").bitwiseAND(F.lit(size - 1)) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    table = np.zeros(size // 8, dtype=np.uint8)
    for part in parts.collect():
        at = (part["bucket"] - 1) * 4096
        table[at : at + 4096] = np.frombuffer(part["bits"], dtype=np.uint8)
    return table


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``min_count`` times in a language, and the number of words by language.

    Columns: lang, words, n, and most_followed, the highest count of a phrase with one more word at the end (0 if that is rare).
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.col("lang").cast("string"))
    counted = texts.mapInArrow(_count_words, "lang string, text string, word long, phrase long, n long")
    words = write_scratch(counted.groupBy("lang", "text", "word", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n_words"))
    places = words.agg(F.sum("n")).first()[0] or 0
    vocabulary = words.where(F.col("n") >= min_count)
    level = vocabulary.select("lang", F.array("text").alias("words"), "phrase", "n")
    found = []
    for length in range(1, longest):
        count = level.count()
        frequent = spark.sparkContext.broadcast(_bit_table(level, count))
        hot = level.where(F.col("n") > places / HOT_SHARE).select("phrase").distinct().collect()
        hot = np.array([r["phrase"] for r in hot], dtype=np.int64).view(np.uint64)
        stripes = (
            texts.mapInArrow(_count_next_words(length, frequent, hot), "prefix long, part int, word array<long>, n array<long>")
            .repartition("prefix", "part")
            .sortWithinPartitions("prefix", "part")
            .mapInArrow(_merge_stripes(min_count), "prefix long, total long, word array<long>, phrase array<long>, n array<long>")
        )
        stripes = write_scratch(stripes, "stripes").withColumnRenamed("prefix", "key")
        followed = stripes.groupBy("key").agg(F.sum("total").alias("total"), F.max(F.array_max("n")).alias("most"))
        found.append(
            level.join(followed, F.col("phrase") == F.col("key")).select(
                "lang", "words", F.col("total").alias("n"), F.coalesce("most", F.lit(0)).alias("most_followed")
            )
        )
        grown = stripes.select("key", F.explode(F.arrays_zip("word", "phrase", "n")).alias("next")).select("key", "next.*")
        prefixes = level.select("lang", "words", F.col("phrase").alias("key"))
        level = write_scratch(
            grown.join(prefixes, "key")
            .join(vocabulary.select("lang", "text", "word"), ["lang", "word"])
            .select("lang", F.array_append("words", F.col("text")).alias("words"), "phrase", "n"),
            "phrases",
        )
    found.append(level.select("lang", "words", "n", F.lit(0).cast("long").alias("most_followed")))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return write_scratch(phrases, "frequent-phrases"), totals


def mine_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, per_language: int = PHRASES_PER_LANGUAGE
) -> DataFrame:
    """The ``per_language`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the parts left and right of its weakest cut do, ``n`` the words of the
    language and ``score`` 1000 * a * n / (l * r), rounded down. A phrase that always stands inside the same longer one is
    left out.
    """
    phrases, totals = frequent_phrases(docs, min_count, longest)
    size = F.size("words")
    text = F.array_join("words", " ")
    inner = phrases.where(size > 2).select("lang", F.expr("slice(words, 2, size(words) - 1)").alias("words"), "n")
    preceded = inner.groupBy("lang", "words").agg(F.max("n").alias("most_preceded"))
    candidates = (
        phrases.where(size > 1)
        .join(preceded, ["lang", "words"], "left")
        .where(F.greatest("most_followed", F.coalesce("most_preceded", F.lit(0))) < F.col("n"))
    )
    counts = phrases.select("lang", text.alias("part"), F.col("n").alias("times"))
    cuts = candidates.select(
        "lang",
        text.alias("phrase"),
        F.col("n").alias("a"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), size - 1),
                lambda k: F.struct(
                    F.array_join(F.slice("words", F.lit(1), k), " ").alias("left"),
                    F.array_join(F.slice("words", k + 1, size - k), " ").alias("right"),
                ),
            )
        ).alias("cut", "parts"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.withColumnsRenamed({"part": side, "times": name})
        cuts = cuts.withColumn(side, F.col(f"parts.{side}")).join(part, ["lang", side])
    wide = {c: f"cast({c} as decimal(38, 0))" for c in "alrn"}
    scored = cuts.join(totals.withColumnRenamed("n_words", "n"), "lang").withColumn(
        "score", F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    )
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    ).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # Most phrases are ruled out within parts of a language, so that no task ranks all of them.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    first = weakest.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= per_language)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= per_language).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of each language in the corpus."""
    return mine_collocations(read_corpus(spark, tables_dir))
