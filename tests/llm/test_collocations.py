import re
from collections import Counter, defaultdict

import pytest
from samples import words

from sidelined.llm import collocations
from sidelined.llm.collocations import mine_collocations


def plain_collocations(rows, min_count, per_language):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        scored = []
        for p, a in often.items():
            if inside[p] < a:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:per_language], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def phrase_rows():
    """Made-up texts with phrases that come back, one very common word, odd languages, and pieces of all lengths."""
    rows = []
    for i in range(120):
        text = " ".join(words(i, 60, 12)) + (", The old Mill on the hill. " if i % 2 else "\nthe old mill\t;") + "so so so so so so"
        rows.append((text, ["en", "fr", None, "und"][i % 4]))
    return rows + [(None, "en"), ("", None), (" ,. \n", "de"), ("É é É é", "en"), ("solo", "xx"), ("so " * 20_000, "en")]


@pytest.mark.parametrize("held, bits, per_language", [(2_000_000, 1 << 28, 2000), (50, 1 << 15, 7)])
def test_equals_plain_counts(spark, monkeypatch, held, bits, per_language):
    monkeypatch.setattr(collocations, "HELD_PLACES", held)
    monkeypatch.setattr(collocations, "MOST_BITS", bits)
    docs = spark.createDataFrame(phrase_rows(), "text string, lang string").selectExpr("*", "1 as n", "'x' as word")
    got = mine_collocations(docs.repartition(5), 6, per_language=per_language).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(phrase_rows(), 6, per_language)
    assert len(got) > 20


def test_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000
    got = spark.sql(f"select (1000 * cast({big} as decimal(38, 0)) * cast({big} as decimal(38, 0))) div (cast({big - 1} as decimal(38, 0)) * 7)")
    assert got.first()[0] == 1000 * big * big // ((big - 1) * 7)


def test_no_rows(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
