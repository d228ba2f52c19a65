"""One feature row per player from the clean spells and the first profiles.

All per-player spell figures come out of a single grouped aggregation on ``player_name``: the
body-part counts are a closed set of labels, so each has its own conditional count instead of
a second grouping. Spark combines every aggregate map-side before the shuffle, so a player who
holds a large share of all spells still sends one partial row per input partition.

The "latest" spell of a player is the first in the order start date descending, ``seq``
ascending; ``max(struct(date_from_p, -seq, ...))`` picks exactly that one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidelined.functions.rounding import decimal_round, scale_round
from sidelined.operators.profiles import first_profile, typed_profile_columns, workload_pct
from sidelined.schemas import PLAYER_FEATURE_COLUMNS
from sidelined.settings import BODY_PART_DEFAULT, BODY_PART_RULES, DEFAULT_SETTINGS, Settings

BODY_PARTS = tuple(label for label, _ in BODY_PART_RULES) + (BODY_PART_DEFAULT,)
NO_INJURY_DAYS = 999
SPAN_DAYS_PER_MONTH = 30.4
DAY_ROWS = 262144
LEAST_DAY_ROWS = 65536
PARTITIONS_A_TASK = 8


def spell_aggregates(clean: DataFrame, keys: list[str], *others: Column) -> DataFrame:
    """Counts, sums and extremes of the spells of each group. Those of two sets of spells can be merged.

    A row stands for one spell, or for as many as its column ``spells`` says: its fields are then those of the latest one, and
    ``earliest`` is the first start. ``others`` are further aggregates.
    """
    latest_key = [F.col("date_from_p"), (-F.col("seq")).alias("neg_seq")]

    def count(counted: Column) -> Column:
        return F.sum(F.when(counted, F.col("spells")).otherwise(0)) if "spells" in clean.columns else F.count_if(counted)

    aggs: list[Column] = [
        *others,
        count(F.lit(True)).alias("total_injuries"),
        count(F.col("in_last_12m")).alias("injuries_last12m"),
        count(F.col("in_season")).alias("injuries_curr_season"),
        count(F.col("severity") == "severe").alias("severe_injuries"),
        count(F.col("severity") == "moderate").alias("moderate_injuries"),
        F.sum("days_missed_n").alias("total_days_lost"),
        F.sum("games_missed_n").alias("total_games_lost"),
        F.min("earliest" if "spells" in clean.columns else "date_from_p").alias("first_from"),
        F.max("date_from_p").alias("last_from"),
        F.max(
            F.when(
                F.col("is_current"),
                F.struct(*latest_key, F.col("injury"), F.col("date_until_p")),
            )
        ).alias("cur"),
        F.max(F.when(~F.col("is_current"), F.struct(*latest_key, F.col("date_until_p")))).alias("prev"),
    ]
    for i, part in enumerate(BODY_PARTS):
        is_part = F.col("body_part") == part
        aggs.append(count(is_part).alias(f"part_n{i}"))
        aggs.append(F.max(F.when(is_part, F.struct(*latest_key))).alias(f"part_r{i}"))
    return clean.groupBy(*keys).agg(*aggs)


def merge_aggregates(parts: DataFrame, keys: list[str]) -> DataFrame:
    """The aggregates of several sets of spells together, from rows of ``spell_aggregates`` for each set."""

    def merged(column: str) -> Column:
        if column == "first_from":
            return F.min(column)
        return F.max(column) if column in ("last_from", "cur", "prev") or column.startswith("part_r") else F.sum(column)

    return parts.groupBy(*keys).agg(*[merged(c).alias(c) for c in parts.columns if c not in keys])


def _recurrence_columns() -> dict[str, Column]:
    """Body parts ranked by count, then by their latest spell, as one SQL expression per column.

    Each part becomes (-count, -days of its latest start, seq of that spell, part); sorting these
    ascending gives count descending, then latest first, then lowest ``seq``.
    """
    ranked = ", ".join(
        f"named_struct('neg_n', -part_n{i}, "
        f"'neg_day', datediff(DATE'1970-01-01', part_r{i}.date_from_p), "
        f"'seq', -part_r{i}.neg_seq, 'part', '{part}', 'n', part_n{i})"
        for i, part in enumerate(BODY_PARTS)
    )
    parts = f"array_sort(filter(array({ranked}), x -> x.n > 0))"
    recurring = f"transform(filter({parts}, x -> x.n >= 2), x -> x.part)"
    return {
        "recurring_parts": F.expr(f"array_join({recurring}, ', ')"),
        "has_recurring": F.expr(f"size({recurring}) > 0"),
        "dominant_body_part": F.expr(f"get({parts}, 0).part"),
    }


def spell_figures(clean: DataFrame, as_of: dt.date | Column, keys: list[str] | None = None) -> DataFrame:
    """Per-player totals, recurrence, frequency, current spell and days since the last one.

    ``as_of`` is the reporting day, a date or a column of the grouping keys.
    """
    keys = keys or ["player_name"]
    return figures_from_aggregates(spell_aggregates(clean, keys), as_of, keys)


def figures_from_aggregates(agg: DataFrame, as_of: dt.date | Column, keys: list[str]) -> DataFrame:
    """The figures of ``spell_figures`` from aggregates of the same reporting day."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    span = F.datediff(F.col("last_from"), F.col("first_from"))
    n = F.nullif(F.col("total_injuries"), F.lit(0))
    rate = n.cast("double") / (
        F.greatest(span.cast("double") / F.lit(SPAN_DAYS_PER_MONTH), F.lit(1.0)) / F.lit(10.0)
    )
    return agg.select(
        *keys,
        "total_injuries",
        "injuries_last12m",
        "injuries_curr_season",
        "severe_injuries",
        "moderate_injuries",
        "total_days_lost",
        "total_games_lost",
        scale_round(F.col("total_days_lost").cast("double") / n, 1).alias("avg_days_per_injury"),
        n.alias("n"),
        span.cast("bigint").alias("span_days"),
        decimal_round(rate, 2).alias("inj_per_season"),
        *[e.alias(k) for k, e in _recurrence_columns().items()],
        F.col("cur.injury").alias("current_injury"),
        F.col("cur.date_from_p").alias("injury_date"),
        F.col("cur.date_until_p").alias("expected_return"),
        F.datediff(F.col("cur.date_until_p"), as_of_col).cast("bigint").alias("days_until_return"),
        F.col("cur").isNotNull().alias("is_currently_injured"),
        F.coalesce(
            F.datediff(as_of_col, F.col("prev.date_until_p")).cast("bigint"),
            F.lit(NO_INJURY_DAYS).cast("bigint"),
        ).alias("days_since_last_inj"),
    )


def risk_score_raw(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The unrounded score: seven capped, weighted factors added in a fixed order."""
    w = settings.weights

    def clip(c: str, hi: int) -> Column:
        return F.least(F.greatest(F.col(c), F.lit(0)), F.lit(hi)).cast("double")

    age = F.col("age")
    age_points = None
    for min_age, tenths in settings.age_bands.bands:
        points = w.age * tenths / 10.0
        cond = age >= min_age
        age_points = (
            F.when(cond, F.lit(points)) if age_points is None else age_points.when(cond, F.lit(points))
        )
    age_points = age_points.otherwise(F.lit(w.age * settings.age_bands.floor_tenths / 10.0))

    s = F.lit(0.0)
    s = s + clip("injuries_last12m", 4) / F.lit(4.0) * F.lit(w.injuries_last_12m)
    s = s + clip("total_injuries", 12) / F.lit(12.0) * F.lit(w.career_burden)
    s = s + clip("severe_injuries", 3) / F.lit(3.0) * F.lit(w.injury_severity)
    s = s + clip("load_pct", 100) / F.lit(100.0) * F.lit(w.workload)
    s = s + age_points
    s = s + F.when(F.col("has_recurring"), F.lit(w.recurring_injury)).otherwise(F.lit(0.0))
    s = s + F.when(F.col("days_since_last_inj") < 30, F.lit(w.recent_return)).otherwise(F.lit(0.0))
    return s


def risk_score(raw: Column) -> Column:
    """Clip to 0-99 and round half to even."""
    return F.rint(F.least(F.greatest(raw, F.lit(0.0)), F.lit(99.0))).cast("bigint")


def risk_tier(score: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    t = settings.tiers
    return (
        F.when(score >= t.critical, F.lit("Critical"))
        .when(score >= t.high, F.lit("High"))
        .when(score >= t.moderate, F.lit("Moderate"))
        .otherwise(F.lit("Low"))
    )


def player_features_from(
    profiles: DataFrame,
    clean: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    with_raw_score: bool = False,
) -> DataFrame:
    """The 29-column feature table, one row per player seen in profiles or clean spells.

    ``profiles`` are raw profile rows; ``clean`` the output of ``clean_injuries`` for the same
    reporting day.
    """
    cols = list(PLAYER_FEATURE_COLUMNS) + (["score_raw"] if with_raw_score else [])
    figures = spell_figures(clean, settings.as_of)
    return scored_players(typed_first_profiles(profiles), figures, ["player_name"], settings).select(*cols)


def player_features_by_day(
    profiles: DataFrame,
    typed: DataFrame,
    days: list[dt.date],
    settings: Settings = DEFAULT_SETTINGS,
    known_only: bool = False,
) -> DataFrame:
    """The feature table of every reporting day in ``days``, led by ``snapshot_date``, in one pass over the spells.

    ``typed`` is the output of ``type_spells``. With ``known_only`` a day counts only spells that had started by then,
    so a player without a profile first appears on the day their first spell is known.
    """
    first = typed_first_profiles(profiles).withColumn("snapshot_date", F.array_min(_day_array(days)))
    return features_of_daily_profiles(first, typed, days, settings, known_only)


def _day_array(days: list[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in days]).cast("array<date>")


def _day_partitions(rows: int, cores: int) -> int:
    """Partitions for ``rows`` rows per player and day: small enough to be sorted in memory, and enough for all cores."""
    return max(-(-rows // DAY_ROWS), min(cores, -(-rows // LEAST_DAY_ROWS)), 1)


def _spells_alike(typed: DataFrame, days: list[dt.date], settings: Settings, known_only: bool) -> DataFrame:
    """Spells of a player that count alike on each of ``days``, as one row with their number in ``spells``.

    ``since`` is the first day they count for, ``recent_until`` and ``current_until`` are the last ones on which they are recent and
    current. A player with very many spells so has no more rows than there are such days and kinds of injury.
    """
    started = F.col("date_from_p")
    all_days = _day_array(days)
    alike = {
        "since": F.array_min(F.filter(all_days, lambda d: d >= started) if known_only else all_days),
        "recent_until": F.array_max(F.filter(all_days, lambda d: F.date_sub(d, settings.lookback_days) <= started)),
        "current_until": F.array_max(F.filter(all_days, lambda d: d <= F.col("date_until_p"))),
        "in_season": started >= F.lit(settings.season_start),
    }
    keys = ["player_name", *alike, "severity", "body_part"]
    latest = F.struct("date_from_p", (-F.col("seq")).alias("neg_seq"), "injury", "date_until_p")
    return (
        typed.filter(started.isNotNull())
        .withColumns(alike)
        .filter(F.col("since").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("spells"),
            F.sum("days_missed_n").alias("days_missed_n"),
            F.sum("games_missed_n").alias("games_missed_n"),
            F.min("date_from_p").alias("earliest"),
            F.max(latest).alias("latest"),
        )
        .select(
            *keys, "spells", "days_missed_n", "games_missed_n", "earliest", "latest.date_from_p", "latest.injury",
            "latest.date_until_p", (-F.col("latest.neg_seq")).alias("seq"),
        )
    )


def features_of_daily_profiles(
    profiles: DataFrame, typed: DataFrame, days: list[dt.date], settings: Settings, known_only: bool
) -> DataFrame:
    """``player_features_by_day`` for typed ``profiles`` that may change from day to day.

    These have one row per player and ``snapshot_date`` from which on it holds; columns besides the profile fields are passed on.
    Spells and profiles are sent over the network once, player by player, and multiplied by the days only then.
    """
    fields = [c for c in profiles.columns if c not in ("snapshot_date", "player_name")]
    passed_on = [c for c in fields if c not in typed_profile_columns()]
    spells = _spells_alike(typed, days, settings, known_only)
    rows = profiles.select(
        "player_name", F.col("snapshot_date").alias("since"), F.struct("snapshot_date", *fields).alias("profile"),
        F.lit(0).cast("bigint").alias("spells"),
    ).unionByName(spells, allowMissingColumns=True)
    # Nobody knows whose the spells without a name are, so they do not go with a profile without one.
    rows = rows.withColumn("apart", F.col("player_name").isNull() & F.col("profile").isNotNull())
    cores = typed.sparkSession.sparkContext.defaultParallelism
    parts = _day_partitions((profiles.count() + typed.count()) * len(days), cores)
    daily = rows.repartition(parts, "player_name").withColumn(
        "snapshot_date", F.explode(F.filter(_day_array(days), lambda d: d >= F.col("since")))
    )
    flagged = daily.withColumns({
        "is_current": F.coalesce(F.col("snapshot_date") <= F.col("current_until"), F.lit(False)),
        "in_last_12m": F.coalesce(F.col("snapshot_date") <= F.col("recent_until"), F.lit(False)),
    })
    keys = ["snapshot_date", "player_name", "apart"]
    aggregates = spell_aggregates(flagged, keys, F.max("profile").alias("profile"))
    figures = figures_from_aggregates(aggregates, F.col("snapshot_date"), [*keys, "profile"])
    joined = figures.select(*[c for c in figures.columns if c != "profile"], *[F.col(f"profile.{c}").alias(c) for c in fields])
    keys = ["snapshot_date", "player_name", *passed_on]
    scored = with_scores(joined, keys, settings).select("snapshot_date", *passed_on, *PLAYER_FEATURE_COLUMNS)
    # A task sorts its partitions one after another, so memory stays small and so does the number of files per day.
    return scored.coalesce(max(parts // PARTITIONS_A_TASK, min(parts, cores)))


def typed_first_profiles(profiles: DataFrame) -> DataFrame:
    """Typed fields of each player's first profile."""
    return first_profile(profiles).select("player_name", *[e.alias(n) for n, e in typed_profile_columns().items()])


def scored_players(first: DataFrame, figures: DataFrame, keys: list[str], settings: Settings) -> DataFrame:
    """Join typed profiles and spell figures on ``keys``, fill defaults, and add score and tier."""
    return with_scores(first.join(figures, keys, "full"), keys, settings)


def with_scores(joined: DataFrame, keys: list[str], settings: Settings) -> DataFrame:
    """Fill the defaults of missing profiles or spells, and add score and tier."""
    defaults = typed_profile_columns()
    filled = joined.select(
        *keys,
        *[F.coalesce(F.col(n), defaults[n]).alias(n) for n in defaults],
        workload_pct(F.coalesce(F.col("minutes_last30"), defaults["minutes_last30"])).alias("load_pct"),
        *[
            F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
            for c in (
                "total_injuries", "injuries_last12m", "injuries_curr_season", "severe_injuries",
                "moderate_injuries", "total_days_lost", "total_games_lost",
            )
        ],
        F.coalesce(F.col("avg_days_per_injury"), F.lit(0.0)).alias("avg_days_per_injury"),
        F.coalesce(F.col("inj_per_season"), F.lit(0.0)).alias("inj_per_season"),
        F.coalesce(F.col("has_recurring"), F.lit(False)).alias("has_recurring"),
        F.coalesce(F.col("recurring_parts"), F.lit("")).alias("recurring_parts"),
        F.coalesce(F.col("dominant_body_part"), F.lit("none")).alias("dominant_body_part"),
        F.coalesce(F.col("days_since_last_inj"), F.lit(NO_INJURY_DAYS).cast("bigint")).alias(
            "days_since_last_inj"
        ),
        "current_injury",
        "injury_date",
        "expected_return",
        "days_until_return",
        F.coalesce(F.col("is_currently_injured"), F.lit(False)).alias("is_currently_injured"),
    )
    raw = risk_score_raw(settings)
    scored = filled.withColumn("score_raw", raw).withColumn("risk_score", risk_score(F.col("score_raw")))
    return scored.withColumn("risk_tier", risk_tier(F.col("risk_score"), settings))
