import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from samples import corpus, mixed_rows, words

from sidelined.llm.ngram_scores import _discounts, score_texts, split_held_out, train
from sidelined.llm.words import WORD
from sidelined.sources.storage import scratch_path


def tokens(text):
    return [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


def plain_model(texts):
    """Interpolated modified Kneser-Ney over word pairs, with dictionaries."""
    pairs = Counter(p for t in texts for p in zip(["<s>", *tokens(t)], tokens(t)))
    ended, total, kinds = Counter(w for _, w in pairs), Counter(), defaultdict(Counter)
    for (h, _), n in pairs.items():
        total[h] += n
        kinds[h][min(n, 3)] += 1
    of = lambda counts: [0, *_discounts(*[sum(c == n for c in counts.values()) for n in (1, 2, 3, 4)])]
    d, e = of(pairs), of(ended)
    spare = sum(e[min(n, 3)] for n in ended.values()) / len(pairs)

    def p(h, w):
        alone = (ended[w] - e[min(ended[w], 3)]) / len(pairs) + spare / (len(ended) + 1)
        if not total[h]:
            return alone
        left = sum(d[k] * n for k, n in kinds[h].items()) / total[h]
        return (pairs[h, w] - d[min(pairs[h, w], 3)]) / total[h] + left * alone

    return p, ended


@pytest.fixture(scope="module")
def rows():
    texts = [(300 + i, " ".join(words(f"t{i}", 60, 80)).title()) for i in range(60)]
    return mixed_rows() + texts + [(400, "nothing here is known"), (401, "w1 w2 w3 unknownword w4")]


def test_same_as_a_plain_model(spark, rows):
    docs = split_held_out(corpus(spark, rows))
    held = {d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2 for d, _ in rows}
    training = [t for d, t in rows if not held[d]]
    p, ended = plain_model(training)
    count = Counter(w for t in training for w in tokens(t))
    got = score_texts(docs, train(docs.where("not held_out"), scratch_path(spark, "pairs"))).collect()
    expected = []
    for d, t in rows:
        ws = tokens(t)
        base = sum(math.log10((count[w] + 1) / (sum(count.values()) + len(count) + 1)) for w in ws)
        score = sum(math.log10(p(h, w)) for h, w in zip(["<s>", *ws], ws))
        expected.append((repr(d), held[d], len(ws), sum(count[w] > 0 for w in ws), sum(count.values()), base, score))
    for a, b in zip(sorted((repr(r.doc_id), *r[1:]) for r in got), sorted(expected), strict=True):
        assert a[:5] == b[:5]
        assert a[5:] == pytest.approx(b[5:], rel=1e-9)
    for h in ("<s>", "w1", "w17", "never seen"):
        assert sum(p(h, w) for w in ended) + p(h, "unknown") == pytest.approx(1)
    unseen = [r for r in got if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in unseen) > 1.5 * sum(r.base_score for r in unseen)


@pytest.mark.parametrize("held_out", [True, None])
def test_nothing_to_learn_from(spark, held_out):
    docs = split_held_out(corpus(spark, [(1, "a b")] if held_out else []))
    got = score_texts(docs, train(docs.where("doc_id is null"), scratch_path(spark, "pairs"))).collect()
    assert [r.score for r in got] == ([0.0] if held_out else [])
