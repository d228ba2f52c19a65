"""A feature table brought up to date by deliveries equals one computed over all spells."""

import pytest
from pyspark.sql import functions as F

from sidelined.operators.cleaning import clean_injuries
from sidelined.plans import updates
from sidelined.plans.features import player_features
from sidelined.settings import DEFAULT_SETTINGS
from sidelined.sources.tables import injury_rows, profile_rows
from tests.helpers import rows_of


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_updated_players_equal_a_full_rebuild(spark, request, scratch, tables):
    tables = request.getfixturevalue(tables)
    got = updates.update_player_features(spark, tables, out_dir=scratch)
    full = player_features(spark, tables)
    by_hand = clean_injuries(injury_rows(spark, tables), DEFAULT_SETTINGS).filter("source = 'manual'")
    new = by_hand.groupBy("player_name").agg(F.count("*").alias("new_spells"))
    assert rows_of(got.select("player_name", "new_spells")) == rows_of(new)
    assert rows_of(got.select("player_name", *updates.UPDATE_COLUMNS)) == rows_of(
        full.join(new, "player_name").select("player_name", *updates.UPDATE_COLUMNS)
    )
    assert got.filter("old_score is not null").count() > 0
    assert rows_of(updates.read_features(spark, f"{scratch}/feature_store")) == rows_of(full)


def test_deliveries_in_any_order_and_repeated(spark, small, scratch):
    raw, profiles = injury_rows(spark, small), profile_rows(spark, small)
    part = F.pmod(F.xxhash64("seq"), F.lit(4))
    tables = []
    for name, order in (("forth", [1, 2, 3]), ("back", [3, 2, 2, 1, 3])):
        store = f"{scratch}/{name}"
        updates.create_store(profiles, raw.filter(part == 0), store)
        results = {}
        for k in order:
            result = rows_of(updates.add_spells(raw.filter(part == k), store, f"part-{k}"))
            assert results.setdefault(k, result) == result
        tables.append(rows_of(updates.read_features(spark, store)))
    assert tables[0] == tables[1] == rows_of(player_features(spark, small))


def test_a_delivery_that_stopped_is_done_again(spark, small, scratch, monkeypatch):
    raw, profiles = injury_rows(spark, small), profile_rows(spark, small)
    late = F.col("seq") % 5 == 0
    updates.create_store(profiles, raw.filter(~late), scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(updates.storage, "write_marker", stop)
        with pytest.raises(KeyboardInterrupt):
            updates.add_spells(raw.filter(late), scratch, "late")
    updates.add_spells(raw.filter(late), scratch, "late")
    assert rows_of(updates.read_features(spark, scratch)) == rows_of(player_features(spark, small))
