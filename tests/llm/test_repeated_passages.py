import re

import pytest
from samples import corpus, mixed_rows, words

from sidelined.llm.repeated_passages import remove_repeated_passages
from sidelined.llm.words import WORD


def brute_force(rows, window):
    split = [(d, re.findall(WORD, t or "")) for d, t in rows]
    first = {}
    for d, ws in split:
        for i in range(len(ws) - window + 1) if d is not None else ():
            key = tuple(ws[i : i + window])
            first[key] = min(d, first.get(key, d))
    out = []
    for d, ws in split:
        gone = set()
        for i in range(len(ws) - window + 1) if d is not None else ():
            if first[tuple(ws[i : i + window])] < d:
                gone.update(range(i, i + window))
        out.append((d, len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [3, 50])
def test_same_as_comparing_every_window(spark, window):
    rows = mixed_rows() + [(50, " ".join(["again"] * 200)), (51, " ".join(["again"] * 55 + words(1, 9)))]
    got = remove_repeated_passages(corpus(spark, rows), window).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got], key=repr) == brute_force(rows, window)
    for r in got:
        assert sum(x.end - x.begin for x in r.removed) == r.n_removed
        assert all(a.end < b.begin for a, b in zip(r.removed, r.removed[1:]))


def test_no_rows(spark):
    assert remove_repeated_passages(corpus(spark, []), 50).collect() == []
