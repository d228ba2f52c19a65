"""Ledger JSON import and CSV round trips with awkward values."""

import datetime as dt
import json
import os

import pytest

from sidelined.schemas import LEDGER_COLUMNS, RAW_INJURIES
from sidelined.sources import ledger_store
from tests.helpers import rows_of

D = dt.date


def _entries():
    return [
        {"seq": 1, "player_name": "Ana Lo", "club": "North, FC", "risk_score": 83, "ml_predicted_tier": "Critical",
         "predicted_injury_window": "Currently injured", "recommendation": "Injured — return in 10d",
         "prediction_date": "2026-01-05", "outcome": "correct", "outcome_date": "2026-03-01"},
        {"seq": 2, "player_name": "Bo \"B\"", "club": None, "risk_score": None, "ml_predicted_tier": "",
         "predicted_injury_window": "Low probability", "recommendation": "No action required",
         "prediction_date": "2026-01-12", "outcome": None, "outcome_date": None},
        {"seq": 3, "player_name": "Cy", "prediction_date": "2026-01-19"},
    ]


def test_ledger_json_array_and_lines_read_the_same(spark, scratch):
    with open(os.path.join(scratch, "array.json"), "w", encoding="utf-8") as f:
        json.dump(_entries(), f, ensure_ascii=False, indent=2)
    with open(os.path.join(scratch, "lines.json"), "w", encoding="utf-8") as f:
        for e in _entries():
            f.write(json.dumps(e, ensure_ascii=False) + "\n")
    a = ledger_store.read_ledger_json(spark, os.path.join(scratch, "array.json"))
    b = ledger_store.read_ledger_json(spark, os.path.join(scratch, "lines.json"))
    assert a.columns == list(LEDGER_COLUMNS)
    assert rows_of(a) == rows_of(b)
    cy = [r for r in a.collect() if r["seq"] == 3][0]
    assert cy["club"] is None and cy["outcome"] is None and cy["prediction_date"] == D(2026, 1, 19)


def test_ledger_json_missing_is_empty_and_malformed_fails(spark, scratch):
    assert ledger_store.read_ledger_json(spark, os.path.join(scratch, "absent.json")).count() == 0
    with open(os.path.join(scratch, "bad.json"), "w") as f:
        f.write('[{"seq": 1, "player_name": "A", "prediction_date": "2026-01-05"}, {"seq": 2,')
    with pytest.raises(Exception):
        ledger_store.read_ledger_json(spark, os.path.join(scratch, "bad.json")).collect()


def test_ledger_json_written_back(spark, scratch):
    with open(os.path.join(scratch, "in.json"), "w", encoding="utf-8") as f:
        json.dump(_entries(), f)
    ledger = ledger_store.read_ledger_json(spark, os.path.join(scratch, "in.json"))
    ledger_store.write_ledger_json(ledger, os.path.join(scratch, "out"))
    assert rows_of(ledger_store.read_ledger_json(spark, os.path.join(scratch, "out"))) == rows_of(ledger)
