import random
import re

import pytest
import xxhash
from samples import corpus, mixed_rows, words

from sidelined.llm import near_copies
from sidelined.llm.components import connected_components
from sidelined.llm.near_copies import group_near_copies, keep_one_of_near
from sidelined.llm.words import WORD


def fingerprint(text):
    ws = re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(ws[i : i + 4]) for i in range(max(1, len(ws) - 3))] if ws else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(pairs):
    """Smallest id reachable over links of at most four bits, comparing all pairs."""
    component = {}
    left = sorted(pairs, key=lambda p: p[0])
    for d, f in left:
        if d in component:
            continue
        component[d], todo = d, [f]
        while todo:
            near = todo.pop()
            for e, g in left:
                if e not in component and bin(near ^ g).count("1") <= 4:
                    component[e] = d
                    todo.append(g)
    return component


@pytest.mark.parametrize("full_bucket", [3, 1000])
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, full_bucket):
    monkeypatch.setattr(near_copies, "FULL_BUCKET", full_bucket)
    base = words("base", 300)
    rows = mixed_rows()
    for i in range(120):  # near copies with a few words exchanged
        other, pick = list(base), random.Random(i)
        for _ in range(1 + i % 9):
            other[pick.randrange(300)] = "Other"
        rows.append((100 + i, " ".join(other)))
    pairs = [(d, fingerprint(t)) for d, t in rows]
    expected = brute_force({(d, f) for d, f in pairs if d is not None})
    got = group_near_copies(corpus(spark, rows)).collect()
    assert sorted((repr(r.doc_id), r.fingerprint % 2**64) for r in got) == sorted((repr(d), f) for d, f in pairs)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected
    assert len(set(expected.values())) < len(expected) - 30


def test_long_chains_have_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_no_rows(spark):
    assert group_near_copies(corpus(spark, [])).collect() == []


def test_one_document_of_each_group_stays(spark):
    """Made-up texts: some share an id or have none, and one is a copy of another."""
    texts = {name: " ".join(words(name, 80)) for name in "abcde"}
    near = texts["a"] + " end"
    rows = [(1, texts["a"]), (1, texts["b"]), (2, near), (3, texts["c"]), (None, texts["c"]), (None, texts["d"]), (None, texts["d"])]
    rows += [(4, texts["e"]), (4, texts["e"]), (5, None), (6, "")]
    left = keep_one_of_near(corpus(spark, rows), most_bits=12)
    assert left.columns == corpus(spark, []).columns
    got = sorted((repr(r.doc_id), r.text or "") for r in left.collect())
    assert got == sorted([("1", texts["a"]), ("1", texts["b"]), ("3", texts["c"]), ("None", texts["d"]), ("4", texts["e"]), ("5", "")])
