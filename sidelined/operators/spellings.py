"""Players whose records are split over several spellings of their name.

Rows without a name belong to no player: they keep their null name and are not counted as a spelling.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    """What spellings of one name share: composed accents, single inner spaces, none around, lower case."""

    def key(spelling: str | None) -> str | None:
        return None if spelling is None else " ".join(unicodedata.normalize("NFC", spelling).split()).lower()

    def keys(names: pd.Series) -> pd.Series:
        return pd.Series([key(n) for n in names], dtype="object")

    return F.pandas_udf(keys, "string")(name)


def kept_names(profiles: DataFrame, raw_injuries: DataFrame) -> DataFrame:
    """Every spelling with its kept name and the number of spellings of that player.

    The kept name is the spelling of the earliest profile, else of the earliest spell. Rows shrink to one per spelling before
    names are compared.
    """
    seen = profiles.select("player_name", F.lit(0).alias("kind"), "seq").unionByName(
        raw_injuries.select("player_name", F.lit(1).alias("kind"), "seq")
    )
    spellings = seen.filter(F.col("player_name").isNotNull()).groupBy("player_name").agg(F.min(F.struct("kind", "seq")).alias("first_seen"))
    keyed = spellings.withColumn("name_key", name_key(F.col("player_name")))
    players = keyed.groupBy("name_key").agg(
        F.min(F.struct("first_seen", "player_name")).getField("player_name").alias("kept_name"),
        F.count(F.lit(1)).alias("spellings"),
    )
    return keyed.join(players, "name_key").select("player_name", "kept_name", "spellings")


def with_kept_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with each ``player_name`` replaced by its kept name; only spellings that change are looked up."""
    changed = names.filter(F.col("player_name") != F.col("kept_name")).select("player_name", "kept_name")
    return rows.join(changed, "player_name", "left").withColumn(
        "player_name", F.coalesce("kept_name", "player_name")
    ).select(*rows.columns)


def _shortened(text: Column, length: Column) -> Column:
    """``text`` with each single letter left out in turn."""
    return F.transform(
        F.filter(F.sequence(F.lit(0), length), lambda i: i > 0),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)),
    )


def _remains(names: DataFrame, name_id: str) -> DataFrame:
    """One row per distinct key and hash of what is left of it without up to two letters; the key itself travels as a hash too."""
    key, length = F.col("name_key"), F.length("name_key")
    once = names.select("name_key").distinct().withColumn("once", _shortened(key, length))
    twice = F.flatten(F.transform("once", lambda t: _shortened(t, F.length(t))))
    remains = F.array_distinct(F.transform(F.concat(F.array(key), "once", twice), lambda t: F.xxhash64(t)))
    return once.select(F.xxhash64(key).alias(name_id), F.explode(remains).alias("remains"))


def match_names(unknown: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster entries within two edits of each name in ``unknown``: player_name, roster_name, tm_id, edits.

    Two words at most two edits apart become equal when up to two letters are left out of each. So names are joined on what is left of
    them, which finds every such pair without comparing all pairs, and the edits are counted only for those.

    A name leaves over a hundred remains, so these rows hold two hashes each and meet in a merge join: a table that looks small before
    the remains are listed must not be broadcast after it. Names with equal hashes only add pairs to compare.
    """
    entries = roster.select(F.col("player_name").alias("roster_name"), "tm_id", name_key(F.col("player_name")).alias("name_key"))
    entries = entries.filter(F.length("name_key") > 0)
    names = unknown.select("player_name").distinct().withColumn("name_key", name_key(F.col("player_name")))
    longest = entries.agg(F.max(F.length("name_key"))).first()[0] or 0
    names = names.filter(F.length("name_key").between(1, longest + 2))
    pairs = _remains(names, "name_id").join(_remains(entries, "entry_id").hint("merge"), "remains").select("name_id", "entry_id").distinct()
    named = pairs.join(names.withColumn("name_id", F.xxhash64("name_key")), "name_id")
    entries = entries.withColumnRenamed("name_key", "roster_key").withColumn("entry_id", F.xxhash64("roster_key"))
    edits = F.levenshtein("name_key", "roster_key")
    found = named.join(entries, "entry_id").select("player_name", "roster_name", "tm_id", edits.cast("bigint").alias("edits"))
    return found.filter("edits <= 2").distinct()
