"""Tunable rules of the analytics jobs.

Every job takes its reporting day and rules as arguments; nothing reads the clock. The defaults
below are the documented defaults of the service.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Reporting day, season start and look-back window used when a caller gives none.
DEFAULT_AS_OF = dt.date(2026, 4, 1)
DEFAULT_SEASON_START = dt.date(2025, 7, 1)
DEFAULT_LOOKBACK_DAYS = 365

# Ordered keyword rules: the first class with a keyword inside the lower-cased text wins.
SEVERITY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("severe", ("acl", "cruciate", "rupture", "fracture", "meniscus", "disloc", "ligament")),
    ("moderate", ("hamstring", "thigh", "groin", "knee", "hip", "calf", "ankle", "shoulder", "muscle")),
    ("mild", ("strain", "sprain", "bruise", "knock", "illness", "appendix", "physical")),
)
SEVERITY_DEFAULT = "unknown"

BODY_PART_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("knee", ("knee", "acl", "cruciate", "meniscus")),
    ("hamstring", ("hamstring", "thigh")),
    ("ankle", ("ankle",)),
    ("foot", ("foot", "feet", "plantar", "stress fracture")),
    ("groin/hip", ("groin", "hip", "adductor")),
    ("shoulder", ("shoulder", "disloc")),
    ("calf", ("calf",)),
    ("muscle/other", ("muscle", "strain", "sprain", "bruise", "illness", "appendix", "physical", "deficit")),
)
BODY_PART_DEFAULT = "other"

# Texts that mean "no current injury" in the current_injury column (exact, after trimming).
NOT_INJURED_TEXTS = ("", "nan", "none", "null", "NaN", "None", "NAN")

# Tier names, highest first.
TIERS = ("Critical", "High", "Moderate", "Low")

# The sixteen model inputs, in the order the classifiers see them.
FEATURE_NAMES = (
    "age",
    "load_pct",
    "injuries_last12m",
    "total_injuries",
    "severe_injuries",
    "moderate_injuries",
    "total_days_lost",
    "avg_days_per_injury",
    "inj_per_season",
    "has_recurring",
    "days_since_last_inj",
    "is_currently_injured",
    "matches_last30",
    "minutes_last30",
    "injuries_curr_season",
    "position_enc",
)

# Position codes of the model input; any other text encodes as 1.
POSITION_CODES = {"FW": 3, "MF": 2, "DF": 1, "GK": 0}
POSITION_DEFAULT_CODE = 1


@dataclass(frozen=True)
class RiskWeights:
    """Maximum points of each score factor; they need not sum to 100."""

    injuries_last_12m: float = 30.0
    career_burden: float = 15.0
    injury_severity: float = 12.0
    workload: float = 18.0
    age: float = 10.0
    recurring_injury: float = 8.0
    recent_return: float = 7.0


@dataclass(frozen=True)
class AgeBands:
    """Share of the age weight by band, oldest first: (minimum age, tenths of the weight)."""

    bands: tuple[tuple[int, float], ...] = ((33, 10.0), (30, 7.0), (28, 4.0), (25, 2.0))
    floor_tenths: float = 1.0


@dataclass(frozen=True)
class TierCutoffs:
    critical: int = 80
    high: int = 60
    moderate: int = 40


@dataclass(frozen=True)
class WindowBands:
    """Predicted injury window of a fit player: the first band whose minimum score is reached."""

    bands: tuple[tuple[int, str], ...] = (
        (85, "0-2 weeks"),
        (75, "2-4 weeks"),
        (65, "1-2 months"),
        (50, "2-3 months"),
    )
    otherwise: str = "Low probability"
    injured: str = "Currently injured"


# Days after the prediction date that each window label covers: (lower, upper], exclusive lower.
WINDOW_DAYS = {
    "0-2 weeks": (0, 14),
    "2-4 weeks": (14, 28),
    "1-2 months": (30, 60),
    "2-3 months": (60, 90),
}


@dataclass(frozen=True)
class ModelSettings:
    """Tier-classifier settings."""

    algorithm: str = "gradient_boosting"
    n_estimators: int = 200
    learning_rate: float = 0.08
    max_depth: int = 4
    min_samples_leaf: int = 2
    min_samples_split: int = 4
    subsample: float = 0.85
    seed: int = 42
    cv_folds: int = 5
    augment_copies: int = 3
    noise_std: float = 0.05
    noise_seed: int = 42


@dataclass(frozen=True)
class Settings:
    as_of: dt.date = DEFAULT_AS_OF
    season_start: dt.date = DEFAULT_SEASON_START
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    weights: RiskWeights = field(default_factory=RiskWeights)
    age_bands: AgeBands = field(default_factory=AgeBands)
    tiers: TierCutoffs = field(default_factory=TierCutoffs)
    windows: WindowBands = field(default_factory=WindowBands)
    model: ModelSettings = field(default_factory=ModelSettings)

    def at(self, as_of: dt.date) -> "Settings":
        """The same rules with another reporting day."""
        return replace(self, as_of=as_of)


DEFAULT_SETTINGS = Settings()


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
