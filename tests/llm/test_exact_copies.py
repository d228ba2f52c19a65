import hashlib
from collections import Counter

import numpy as np
import pytest
from samples import corpus, mixed_rows

from sidelined.llm import binary_fuse
from sidelined.llm.exact_copies import build_snapshot, digests, find_copies, group_copies, maybe_known


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 5000, 60000])
def test_filter_has_no_false_negatives(n):
    keys = np.random.default_rng(n).integers(0, 2**64, n, dtype=np.uint64)
    made = binary_fuse.build(np.r_[keys, keys])
    assert binary_fuse.contains(keys, *made).all()
    others = np.random.default_rng(n + 1).integers(0, 2**64, 20000, dtype=np.uint64)
    assert binary_fuse.contains(others, *made).mean() < 0.01


def test_largest_id_of_equal_texts_stays(spark):
    rows = mixed_rows() + [(100 + i, "often") for i in range(50)]
    distinct = {(d, t or "") for d, t in rows}
    size = Counter(t for _, t in distinct)
    keep = {}
    for d, t in distinct:
        keep[t] = max(keep.get(t, -1), -1 if d is None else d)
    expected = sorted(
        (repr(d), keep[t] if keep[t] >= 0 else None, size[t], (-1 if d is None else d) == keep[t],
         hashlib.sha256(t.encode()).hexdigest())
        for d, t in distinct
    )
    got = find_copies(corpus(spark, rows)).collect()
    assert sorted((repr(r.doc_id), r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got) == expected


def test_filters_screen_out_new_texts(spark):
    old = digests(corpus(spark, [(i, f"old {i}") for i in range(300)]))
    new = digests(corpus(spark, [(i, f"{'old' if i < 40 else 'new'} {i}") for i in range(300)]))
    passed = {r[0] for r in maybe_known(group_copies(new), build_snapshot(old, 3)).collect()}
    assert {hashlib.sha256(f"old {i}".encode()).hexdigest() for i in range(40)} <= passed
    assert len(passed) < 60


def test_no_rows(spark):
    assert find_copies(corpus(spark, [])).collect() == []
