"""Ordered keyword classification of free-text injury descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sidelined.settings import BODY_PART_DEFAULT, BODY_PART_RULES, SEVERITY_DEFAULT, SEVERITY_RULES


def lowered_text(text: Column) -> Column:
    """Lower-cased text, null counting as empty: the form the keyword rules look at."""
    return F.lower(F.coalesce(text, F.lit("")))


def classify(text: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """The first label with a keyword occurring as a substring of the lower-cased text.

    Null text counts as empty. White space is left as it is, so keywords match only as written.
    """
    return classify_lowered(lowered_text(text), rules, default)


def classify_lowered(lowered: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """``classify`` over text that is already lower-cased."""
    expr = None
    for label, keywords in rules:
        cond = None
        for kw in keywords:
            hit = lowered.contains(kw)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def classify_named(column: str, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """``classify_lowered`` over a lower-cased column given by name, built as one SQL expression.

    The same rules as the Column form; one expression is cheaper to build than a chain of
    several dozen Column calls.
    """
    ref = f"`{column}`"
    branches = []
    for label, keywords in rules:
        cond = " OR ".join(f"contains({ref}, {_sql_text(kw)})" for kw in keywords)
        branches.append(f"WHEN {cond} THEN {_sql_text(label)}")
    return F.expr("CASE " + " ".join(branches) + f" ELSE {_sql_text(default)} END")


def classify_severity(text: Column) -> Column:
    return classify(text, SEVERITY_RULES, SEVERITY_DEFAULT)


def classify_body_part(text: Column) -> Column:
    return classify(text, BODY_PART_RULES, BODY_PART_DEFAULT)
