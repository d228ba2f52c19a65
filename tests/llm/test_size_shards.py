import zlib
from collections import defaultdict

import pytest
from samples import corpus, mixed_rows, words

from sidelined.llm import size_shards
from sidelined.llm.size_shards import shard_by_size


@pytest.mark.parametrize("rows_per_piece", [3, 50_000])
def test_every_row_once_in_near_equal_shards(spark, monkeypatch, rows_per_piece):
    monkeypatch.setattr(size_shards, "ROWS_PER_PIECE", rows_per_piece)
    rows = mixed_rows() + [(7, " ".join(words(i, i % 50))) for i in range(200)] + [(1000 + i, "same") for i in range(300)]
    got = shard_by_size(corpus(spark, rows), 8).collect()
    expected = [(repr(d), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in rows]
    assert sorted((repr(r.doc_id), r.size, r.text_crc32) for r in got) == sorted(expected)
    slots, held = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        held[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(8))
    share, largest = sum(held.values()) / 8, max(r["size"] for r in got)
    assert all(abs(held[s] - share) <= largest for s in range(8))


def test_no_rows(spark):
    assert shard_by_size(corpus(spark, []), 8).collect() == []
