"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the stage before it kept. Stages are written to shared storage and
read back, so a later stage never computes an earlier one again. A null text fails the quality rules; rows that repeat
or lack a ``doc_id`` are treated as the operators of ``sidelined.llm`` state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.llm import exact_copies, near_copies, packing, secrets, text_quality
from sidelined.llm.corpus import read_corpus
from sidelined.llm.tokenizing import word_bpe_path
from sidelined.sources import storage


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = text_quality.fit_line_model(docs, read_corpus(spark, tables_dir, "labels"))
    return text_quality.keep_good_documents(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.keep_one_of_equal(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one_of_near(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts; a character count follows its text."""
    masked = secrets.mask_secrets(docs, storage.scratch_path(spark, "secret-ledger"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place every piece in a sequence."""
    pieces = packing.token_pieces(docs, word_bpe_path())
    return packing.pack_pieces(storage.write_scratch(pieces, "pieces"))


STAGES = [
    ("quality rules", keep_good),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed pieces."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = storage.write_scratch(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
