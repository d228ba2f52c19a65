import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from samples import corpus, mixed_rows, words
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sidelined.llm import token_alignment
from sidelined.llm.token_alignment import (
    BYTE_BPE, PIECES, add_pair_counts, align_tokens, byte_level_tokens, piece_tokens, store_pair_counts,
)


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_BPE, PIECES)]


def plain_alignment(texts, paths):
    """Encode every whole text at once and compare tokens pair by pair."""
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    sides = (byte_level_tokens(a), piece_tokens(b))
    rows = []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if any(b"".join(t[i] for i in x) != (" " + text).encode() for t, x in zip(sides, ids) if text):
            ids = ([], [])
        ends = [list(accumulate(len(t[i]) for i in x)) for t, x in zip(sides, ids)]
        place = [{end: k + 1 for k, end in enumerate(e)} for e in ends]
        groups, done = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [p[end] for p in place]
            groups.append("|".join(",".join(map(str, x[i:j])) for x, i, j in zip(ids, done, stop)))
            done = stop
        starts = [[0, *e] for e in ends]
        links, first = [], 0
        for i, x in enumerate(ids[0]):
            while first < len(ids[1]) and ends[1][first] <= starts[0][i]:
                first += 1
            k = first
            while k < len(ids[1]) and starts[1][k] < ends[0][i]:
                links.append((x, ids[1][k]))
                k += 1
        rows.append((len(ids[0]), len(ids[1]), groups, links))
    held = Counter(pair for *_, links in rows for pair in set(links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [
        (n_a, n_b, len(groups), len(links), ";".join(groups), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links))
        for n_a, n_b, groups, links in rows
    ]


def odd_texts():
    """Made-up texts with runs of white space, broken characters, marks of the tokenizers and words that repeat."""
    return [
        " lead", "tail  \n ", "\n\n  a\tb \t c", "a\r\nb;\r\n  }\r x", "x\u00a0 y \u00a0z\u2003 w\u3000 v", "\u0085 q\u0085",
        "\U0001f9a9\U0001f9a9 flamingo \u0e01\u0e33 \u4f60\u597d\u4e16\u754c", "e\u0301 \u0301x", "under\u2581score", "\u2581",
        "<|endoftext|> <s> </s> <unk> <0x41>", "don't  stop,it's...  ok?!", "\x1c a\x1c b \x00 c\x00", " ", "\n", "\t", "a" * 3000,
        "\ud7ff \ufeff\ufffd \u200b", " ".join(words("repeat", 300, 7)), "    " * 9 + "deep", "3.14 1234567 ١٢٣",
    ]


@pytest.mark.parametrize("remembered", [200_000, 5])
def test_equals_plain_alignment(spark, paths, scratch, monkeypatch, remembered):
    monkeypatch.setattr(token_alignment, "REMEMBERED_UNITS", remembered)
    monkeypatch.setattr(token_alignment, "UNITS_AT_ONCE", remembered)
    if remembered == 5:
        copy = os.path.join(scratch, BYTE_BPE)  # a path of its own, so that workers make a new aligner
        with open(paths[0], "rb") as source, open(copy, "wb") as target:
            target.write(source.read())
        paths = [copy, paths[1]]
    rows = mixed_rows() + [(500 + i, t) for i, t in enumerate(odd_texts())] + [(500, "again"), (None, "again")]
    aligned = align_tokens(corpus(spark, rows), *paths).cache()
    store_pair_counts(aligned, SentencePieceProcessor(model_file=paths[1]).get_piece_size(), f"{scratch}/counts")
    got = [(repr(r[0]), *r[1:]) for r in add_pair_counts(aligned, f"{scratch}/counts").collect()]
    expected = [(repr(d), *x) for (d, _), x in zip(rows, plain_alignment([t for _, t in rows], paths))]
    assert sorted(got) == sorted(expected)


def test_no_rows(spark, paths, scratch):
    aligned = align_tokens(corpus(spark, []), *paths)
    store_pair_counts(aligned, 32_000, f"{scratch}/counts")
    assert add_pair_counts(aligned, f"{scratch}/counts").collect() == []
