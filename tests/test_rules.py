"""Typing and classification rules against straightforward Python statements of the same rules."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sidelined.functions.counts import parse_count
from sidelined.functions.dates import normalize_date
from sidelined.functions.keywords import classify_body_part, classify_severity
from sidelined.functions.rounding import decimal_round, round_half_even_whole, scale_round
from sidelined.settings import BODY_PART_RULES, SEVERITY_RULES

DATE_TEXTS = [
    "2024-03-05", "2024-3-5", "05/03/2024", "5/3/2024", "Mar 5, 2024", "mar  05,  2024", "05 Mar 2024",
    "5 MAR 2024", "March 5, 2024", "MARCH 5, 2024", " \t2024-03-05\t ", "5/3/24", "5 March 2024",
    "31/02/2024", "29/02/2024", "2023-02-29", "-", "?", "unknown", "n/a", "soon", "", None, "Sept 5, 2024",
    "Sep 5, 2024", "May 5, 2024", "5 May 2024", "2024-13-01", "00/01/2024", "0000-01-01", "2024-03-05x",
    "Mar 5 2024", "12345-01-01", "2024-003-05",
]


def python_date(text):
    """The supported forms, parsed with the standard library after collapsing white space."""
    if text is None:
        return None
    s = re.sub(r"[ \t\n\r\f\v]+", " ", text.strip(" \t\n\r\f\v"))
    forms = [
        (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
        (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
        (r"[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}", "%b %d, %Y"),
        (r"[0-9]{1,2} [A-Za-z]{3} [0-9]{4}", "%d %b %Y"),
        (r"[A-Za-z]+ [0-9]{1,2}, [0-9]{4}", "%B %d, %Y"),
    ]
    for shape, fmt in forms:
        if re.fullmatch(shape, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def test_dates_match_python(spark):
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", normalize_date(F.col("s")).alias("d")).collect()}
    for t in DATE_TEXTS:
        assert got[t] == python_date(t), t


def test_dates_of_every_table_row_match_python(spark, small, odd):
    for tables in (small, odd):
        raw = spark.read.parquet(f"{tables}/injury_rows.parquet").select("date_from", "date_until")
        texts = {r[0] for r in raw.collect()} | {r[1] for r in raw.collect()}
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        for r in df.select("s", normalize_date(F.col("s")).alias("d")).collect():
            assert r["d"] == python_date(r["s"]), r["s"]


def python_count(text, default=0):
    if text is None:
        return default
    s = text.replace("+", "").replace("-", "0").strip(" \t\n\r\f\v")
    if re.fullmatch(r"[0-9]+", s) and int(s) < 2**63:
        return int(s)
    return default


COUNT_TEXTS = ["21", "21+", "21 days", "21.0", " 21 ", "-", "-21", "3-4", "?", "", None, "1_000", "+",
               "99999999999999999999", "007", "\t5\t", "٣"]


@pytest.mark.parametrize("default", [0, 26])
def test_counts_match_python(spark, default):
    df = spark.createDataFrame([(t,) for t in COUNT_TEXTS], "s string")
    for r in df.select("s", parse_count(F.col("s"), default).alias("n")).collect():
        assert r["n"] == python_count(r["s"], default), r["s"]


def python_classify(text, rules, default):
    low = (text or "").lower()
    for label, kws in rules:
        if any(k in low for k in kws):
            return label
    return default


INJURY_TEXTS = ["ACL rupture", "Hamstring strain", "Foot injury", "Whiplash", "ham string", "Stress fracture",
                "stress  fracture", "Knock", None, "", "Shoulder disloc.", "Muskelfaserriss", "ILLNESS",
                "Calf\tproblems", "Ankle ligament", "physical deficit"]


def test_keywords_match_python(spark):
    df = spark.createDataFrame([(t,) for t in INJURY_TEXTS], "s string")
    out = df.select("s", classify_severity(F.col("s")).alias("sev"), classify_body_part(F.col("s")).alias("part"))
    for r in out.collect():
        assert r["sev"] == python_classify(r["s"], SEVERITY_RULES, "unknown"), r["s"]
        assert r["part"] == python_classify(r["s"], BODY_PART_RULES, "other"), r["s"]


def test_rounding_matches_python(spark):
    values = [6.5, 26.5, 7.5, 0.125, 2.675, 3.6363636, 4.2249999, 66.66666, 0.5, 1.005, 14.5, 10.0 / 3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select(
        "x", round_half_even_whole(F.col("x")).alias("w"), scale_round(F.col("x"), 1).alias("s"),
        decimal_round(F.col("x"), 2).alias("d2"), decimal_round(F.col("x"), 1).alias("d1"),
    ).collect()
    for r in out:
        assert r["w"] == round(r["x"])
        assert r["d2"] == round(r["x"], 2)
        assert r["d1"] == round(r["x"], 1)
        assert r["s"] == float(int(round(r["x"] * 10))) / 10 or abs(r["s"] - round(r["x"] * 10) / 10) < 1e-12
