"""DuckDB expressions that restate the typing rules, for the reference SQL of the jobs.

The SQL is an independent statement of each job's result: tests run it in DuckDB over the same
Parquet tables and compare it with the Spark output. It is never run by the jobs themselves.
"""

from __future__ import annotations

import datetime as dt

from sidelined.functions.dates import MONTH_ABBREVIATIONS, MONTH_NAMES
from sidelined.settings import BODY_PART_DEFAULT, BODY_PART_RULES, SEVERITY_DEFAULT, SEVERITY_RULES


def _sql_list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def collapse_sql(x: str) -> str:
    return f"regexp_replace({strip_sql(x)}, '\\s+', ' ', 'g')"


def _date_from_parts(y: str, m: str, d: str) -> str:
    return (
        f"CASE WHEN ({y}) >= 1 AND ({m}) >= 1 AND ({d}) >= 1 THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d', ({y}), ({m}), ({d})) AS DATE) END"
    )


def date_sql(x: str) -> str:
    """Typed date of the text column ``x``."""
    s = collapse_sql(x)
    iso = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    slash = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    abbr1 = "^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"
    abbr2 = "^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$"
    full = "^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"

    def g(p: str, i: int) -> str:
        return f"TRY_CAST(regexp_extract({s}, '{p}', {i}) AS INTEGER)"

    def month(p: str, i: int, names) -> str:
        return f"coalesce(list_position({_sql_list(names)}, lower(regexp_extract({s}, '{p}', {i}))), 0)"

    return (
        "CASE "
        f"WHEN regexp_matches({s}, '{iso}') THEN {_date_from_parts(g(iso, 1), g(iso, 2), g(iso, 3))} "
        f"WHEN regexp_matches({s}, '{slash}') THEN {_date_from_parts(g(slash, 3), g(slash, 2), g(slash, 1))} "
        f"WHEN regexp_matches({s}, '{abbr1}') THEN "
        f"{_date_from_parts(g(abbr1, 3), month(abbr1, 1, MONTH_ABBREVIATIONS), g(abbr1, 2))} "
        f"WHEN regexp_matches({s}, '{abbr2}') THEN "
        f"{_date_from_parts(g(abbr2, 3), month(abbr2, 2, MONTH_ABBREVIATIONS), g(abbr2, 1))} "
        f"WHEN regexp_matches({s}, '{full}') THEN "
        f"{_date_from_parts(g(full, 3), month(full, 1, MONTH_NAMES), g(full, 2))} "
        "END"
    )


def count_sql(x: str, default: int = 0) -> str:
    s = strip_sql(f"replace(replace({x}, '+', ''), '-', '0')")
    return (
        f"coalesce(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END, {default})"
    )


def classify_sql(x: str, rules, default: str) -> str:
    low = f"lower(coalesce({x}, ''))"
    parts = []
    for label, kws in rules:
        cond = " OR ".join(f"contains({low}, '{k}')" for k in kws)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{default}' END"


def severity_sql(x: str) -> str:
    return classify_sql(x, SEVERITY_RULES, SEVERITY_DEFAULT)


def body_part_sql(x: str) -> str:
    return classify_sql(x, BODY_PART_RULES, BODY_PART_DEFAULT)


def typed_spells_sql(as_of: str = "2026-04-01", season_start: str = "2025-07-01", lookback_days: int = 365) -> str:
    """SELECT of every raw spell with its typed and flagged columns (rejects included)."""
    lookback_start = (dt.date.fromisoformat(as_of) - dt.timedelta(days=lookback_days)).isoformat()
    return f"""
SELECT *,
  coalesce(date_until_p >= DATE '{as_of}', false) AS is_current,
  coalesce(date_from_p >= DATE '{lookback_start}', false) AS in_last_12m,
  coalesce(date_from_p >= DATE '{season_start}', false) AS in_season
FROM (
  SELECT seq, player_name, tm_id, season, injury, date_from, date_until, days_missed, games_missed, source,
    {date_sql('date_from')} AS date_from_p,
    {date_sql('date_until')} AS date_until_p,
    {count_sql('days_missed')} AS days_missed_n,
    {count_sql('games_missed')} AS games_missed_n,
    {severity_sql('injury')} AS severity,
    {body_part_sql('injury')} AS body_part
  FROM injury_rows
) t
"""


def clean_spells_sql(**kw) -> str:
    return f"SELECT * FROM ({typed_spells_sql(**kw)}) typed WHERE date_from_p IS NOT NULL"
