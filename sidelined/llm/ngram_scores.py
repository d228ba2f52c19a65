"""Log-probabilities of texts under an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and pairs over the whole training part of the corpus. The counts are stored as sorted arrays (see ``hash_store``)
that workers map into memory to score texts. Order two is the highest whose tables stay near the size of the corpus itself: word
triples are nearly all distinct.

A text is its words, A-Z in lower case, and an end token. Each word follows the one before it, the first a start mark. Unknown words share what
the discounts leave over. Defined results: null text is empty and has the end token only; a null ``doc_id`` belongs to the training part;
repeated rows count and are scored each; without training texts every token has probability one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.llm.corpus import read_corpus
from sidelined.llm.hash_store import BUCKETS, HashStore, mounted_path, save_bucket, whole_buckets
from sidelined.llm.tokenizing import worker_memory
from sidelined.llm.words import small_slices, split_words
from sidelined.sources.storage import scratch_path, write_scratch

END = np.uint64(0x5D8F1A2B3C4D5E6F)  # stands for the end token among word hashes
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Model:
    """Folder of the tables; tokens, distinct words and pairs; discounts for counts of 1, 2, 3 or more.

    ``word_spare`` is the share that the discounts of single words leave over.
    """

    folder: str
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_spare: float


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and where each text ends (its end token is the last)."""
    words = split_words(texts, lower=True)
    ends = words.first[1:] + np.arange(1, len(words.first))
    tokens = np.full(int(ends[-1]) if len(ends) else 0, END, dtype=np.uint64)
    inner = np.ones(len(tokens), dtype=bool)
    inner[ends - 1] = False
    tokens[inner] = words.hashes()
    return tokens, ends


def _bucket_of_word(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(56)).astype(np.int64)


def _open(folder: str) -> HashStore:
    stores = worker_memory("hash stores")
    if folder not in stores:
        stores[folder] = HashStore(folder)
    return stores[folder]


def _ids(folder: str, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of every token's word, -1 if unknown, and its count in training."""
    distinct, inverse = np.unique(tokens, return_inverse=True)
    rows, values = _open(f"{folder}/words").find(_bucket_of_word(distinct), distinct.view(np.int64), 1)
    return rows[inverse], values[inverse, 0]


def _previous(ids: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[np.r_[0, ends[:-1]]] = start
    return before


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches, "text", SLICE_BYTES):
        keys, count = np.unique(_tokens(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(count)], names=["key", "n"])


def _count_pairs(folder: str, start: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", SLICE_BYTES):
            tokens, ends = _tokens(batch["text"])
            ids = _ids(folder, tokens)[0]
            keys, count = np.unique(_previous(ids, ends, start) << 32 | ids, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(count)], names=["key", "n"])

    return rows


def _summed(rows: DataFrame, bucket) -> DataFrame:
    """Total of each key, with every bucket whole and sorted in one partition."""
    summed = rows.withColumn("bucket", bucket).repartition("bucket").groupBy("bucket", "key").agg(F.sum("n").alias("n"))
    return summed.sortWithinPartitions("bucket", "key")


def _store_words(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in whole_buckets(batches):
            count = rows["n"].to_numpy()
            save_bucket(f"{folder}/words", bucket, rows["key"].to_numpy(), count.astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([len(count)]), pa.array([count.sum()])], names=["words", "tokens"])

    return run


def _store_pairs(folder: str):
    """Store pair counts; return for each word how many pairs it starts with count 1, 2 and 3 or more, and how many it ends."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in whole_buckets(batches):
            key, count = rows["key"].to_numpy(), rows["n"].to_numpy()
            save_bucket(f"{folder}/pairs", bucket, key, np.minimum(count, 2**32 - 1).astype(np.uint32))
            starts, inverse = np.unique(key >> 32, return_inverse=True)
            kinds = [np.bincount(inverse, count == 1), np.bincount(inverse, count == 2), np.bincount(inverse, count > 2)]
            totals = np.bincount(inverse, count)
            ends, ended = np.unique(key & 0xFFFFFFFF, return_counts=True)
            columns = [np.r_[starts, ends], *[np.r_[x, 0 * ended] for x in (*kinds, totals)], np.r_[0 * starts, ended]]
            columns += [np.r_[np.bincount(np.minimum(count, 5), minlength=6)[n], np.zeros(len(starts) + len(ends) - 1)] for n in (3, 4)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.astype(np.int64)) for c in columns],
                names=["key", "one", "two", "more", "total", "ended", "threes", "fours"],
            )

    return run


def _store_followers(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in whole_buckets(batches):
            values = np.stack([rows[c].to_numpy() for c in ("one", "two", "more", "total", "ended")], axis=1)
            save_bucket(f"{folder}/followers", bucket, rows["key"].to_numpy(), values)
            yield pa.RecordBatch.from_arrays([pa.array([len(values)])], names=["rows"])

    return run


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Chen and Goodman's estimates from how many things were seen once to four times; one half where they are undefined."""
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0
    guesses = (1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1))
    return tuple(float(g) if y and 0 < g < k else 0.5 for k, g in zip((1, 2, 3), guesses))


def train(docs: DataFrame, model_dir: str) -> Model:
    """Count words and pairs of all texts in ``docs`` and store them in ``model_dir``, a new shared folder."""
    folder = mounted_path(model_dir)
    texts = docs.select("text")
    words = _summed(texts.mapInArrow(_count_words, "key long, n long"), F.shiftrightunsigned("key", 56).cast("int"))
    sizes = write_scratch(words.mapInArrow(_store_words(folder), "words long, tokens long"), "word-sizes")
    n_words, tokens = sizes.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    history = F.pmod(F.shiftright("key", 32), F.lit(BUCKETS)).cast("int")
    pairs = _summed(texts.mapInArrow(_count_pairs(folder, n_words), "key long, n long"), history)
    columns = ["one", "two", "more", "total", "ended", "threes", "fours"]
    schema = "key long, " + ", ".join(f"{c} long" for c in columns)
    partial = write_scratch(pairs.mapInArrow(_store_pairs(folder), schema), "followers")
    n1, n2, more, n3, n4 = (x or 0 for x in partial.agg(*[F.sum(c) for c in ("one", "two", "more", "threes", "fours")]).first())
    followers = write_scratch(partial.groupBy("key").agg(*[F.sum(c).alias(c) for c in columns[:5]]), "word-followers")
    *ended, often = followers.agg(
        *[F.count_if(F.col("ended") == n) for n in (1, 2, 3, 4)], F.count_if(F.col("ended") > 2)
    ).first()
    followers.withColumn("bucket", F.pmod("key", F.lit(BUCKETS)).cast("int")).repartition("bucket").sortWithinPartitions(
        "bucket", "key"
    ).mapInArrow(_store_followers(folder), "rows long").agg(F.sum("rows")).first()
    n_pairs, by_word = n1 + n2 + more, _discounts(*ended)
    spare = (by_word[0] * ended[0] + by_word[1] * ended[1] + by_word[2] * often) / max(n_pairs, 1)
    return Model(folder, tokens, n_words, n_pairs, _discounts(n1, n2, n3, n4), by_word, spare)


def _less(count: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return count - np.array([0.0, *discounts])[np.minimum(count, 3).astype(np.int64)]


def pair_probabilities(model: Model, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Probability of each word after the one before it; -1 stands for an unknown word."""
    involved, inverse = np.unique(np.r_[before, ids], return_inverse=True)
    known = _open(f"{model.folder}/followers").find(involved % BUCKETS, involved, 5)[1]
    history, word = known[inverse[: len(ids)]], known[inverse[len(ids) :]]
    keys, inverse = np.unique(np.where((before < 0) | (ids < 0), -1, before << 32 | ids), return_inverse=True)
    count = _open(f"{model.folder}/pairs").find((keys >> 32) % BUCKETS, keys, 1)[1][inverse, 0]
    return interpolate(model, history, word[:, 4], count)


def interpolate(model: Model, history: np.ndarray, ended: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Pair probabilities from the follower counts of the word before, the pairs the word ends, and the pair's count."""
    alone = _less(ended, model.word_discounts) / model.pairs + model.word_spare / (model.words + 1)
    total = np.maximum(history[:, 3], 1)
    spare = np.where(history[:, 3] > 0, history[:, :3] @ np.array(model.pair_discounts) / total, 1)
    return _less(count, model.pair_discounts) / total + spare * alone


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``docs`` (doc_id, held_out, text): token counts and log10 probabilities.

    base_score takes each word alone with one added to its count; score is the model's.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", SLICE_BYTES):
            tokens, ends = _tokens(batch["text"])
            starts = np.r_[0, ends[:-1]]
            ids, count = _ids(model.folder, tokens)
            likely = pair_probabilities(model, _previous(ids, ends, model.words), ids) if model.pairs else count + 1
            base = np.log10((count + 1) / (model.tokens + model.words + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["held_out"],
                    pa.array(ends - starts),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                    pa.array(np.full(len(ends), model.tokens)),
                    pa.array(np.add.reduceat(base, starts)),
                    pa.array(np.add.reduceat(np.log10(likely), starts)),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        rows,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def split_held_out(docs: DataFrame) -> DataFrame:
    """doc_id, text and whether the document is held out of training, one in seven by checksum of its id."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return docs.select(F.col("doc_id").cast("long"), "text", (number % 7 == 2).alias("held_out"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = split_held_out(read_corpus(spark, tables_dir))
    return score_texts(docs, train(docs.where("not held_out"), scratch_path(spark, "pair-model")))
