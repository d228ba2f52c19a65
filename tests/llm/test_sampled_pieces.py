import os
from collections import Counter
from math import exp, log

import numpy as np
import pytest
from samples import corpus, mixed_rows

from sidelined.llm.sampled_pieces import BYTE_PENALTY, PieceModel, decode_documents, encode_documents, sample_pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_paths(text, model):
    """Every segmentation of a short word with its weight."""
    pieces = {model.bytes_of[i]: (i, -log(2 + i)) for i in model.ids.tolist()}
    paths = [((), 0.0, 0)]
    done = {}
    while paths:
        ids, weight, at = paths.pop()
        if at == len(text):
            done[ids] = exp(weight)
            continue
        paths.append(((*ids, int(model.byte_ids[text[at]])), weight - BYTE_PENALTY, at + 1))
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in pieces:
                i, w = pieces[text[at:end]]
                paths.append(((*ids, i), weight + w, end))
    return done


def test_draws_follow_the_weights(path):
    model = PieceModel(path, 1.0)
    n = 40_000
    drawn = Counter(tuple(x.tolist()) for x in sample_pieces([b"thing"] * n, np.arange(n), model, 1))
    paths = all_paths(b" thing", model)
    total = sum(paths.values())
    assert set(drawn) <= set(paths) and len(drawn) > 3
    for ids, weight in paths.items():
        assert abs(drawn[ids] / n - weight / total) < 0.015


def test_decoding_restores_every_text(spark, path):
    rows = mixed_rows() + [(80, "  two  spaces ▁ mark▁ \n\ttab <s> <0x41> \u0000 "), (81, "🙂" * 50), (82, "▁")]
    first, again = (
        sorted((repr(r.doc_id), r.pieces, r.restored) for r in encode_documents(corpus(spark, rows), path, seed).collect())
        for seed in (1, 1)
    )
    assert len(first) == len(rows) and all(r[2] for r in first)
    assert first == again
    other = encode_documents(corpus(spark, rows), path, 2).collect()
    assert sorted((repr(r.doc_id), r.pieces, r.restored) for r in other) != first
    assert encode_documents(corpus(spark, []), path).collect() == []


def test_runs_of_spaces_have_pieces_of_their_own(spark, path):
    from sentencepiece import SentencePieceProcessor

    texts = ["def f():\n    if x:\n        return  1", "   three in front", "two behind  ", " " * 40, "", "plain words"]
    encoder, model = SentencePieceProcessor(model_file=path), PieceModel(path, 0.5)
    runs = {i for i, b in enumerate(model.bytes_of) if len(b) > 1 and not b.strip(b" ")}
    usual = [(i, encoder.encode(t)) for i, t in enumerate(texts)]
    assert len(runs) > 10 and runs & set(usual[0][1])
    got = decode_documents(spark.createDataFrame([*usual, (9, None)], "doc_id long, pieces array<int>"), path)
    assert dict(got.collect()) == {**dict(enumerate(texts)), 9: None}
    drawn = encode_documents(corpus(spark, list(enumerate(texts))), path)
    assert dict(decode_documents(drawn, path).collect()) == dict(enumerate(texts))
    assert all(runs & set(r.pieces) for r in drawn.where("doc_id < 4").collect())
