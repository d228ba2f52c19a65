from collections import defaultdict

import numpy as np
import pytest
from samples import corpus, mixed_rows
from tokenizers import Tokenizer

from sidelined.llm import packing
from sidelined.llm.cutting_stock import cut_plan
from sidelined.llm.packing import END_ID, pack_pieces, token_pieces
from sidelined.llm.tokenizing import word_bpe_path
from sidelined.sources.storage import write_scratch


@pytest.mark.parametrize("rows_per_ranking", [7, 100_000])
def test_every_token_lies_in_one_place(spark, monkeypatch, rows_per_ranking):
    monkeypatch.setattr(packing, "ROWS_PER_RANKING", rows_per_ranking)
    rows = mixed_rows() + [(60, "It's <|endoftext|> ΑΣ ÀÉ 12ab!!")]
    whole = Tokenizer.from_file(word_bpe_path())
    expected = sorted(
        (repr(d), [*whole.encode(t or "", add_special_tokens=False).ids, END_ID]) for d, t in rows
    )
    pieces = write_scratch(token_pieces(corpus(spark, rows), word_bpe_path(), 512), "pieces")
    got = pack_pieces(pieces, 512).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length
        texts[repr(r.doc_id)].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for d, ids in expected:
        if d != "40":  # stands twice in the sample
            joined = sorted(texts[d])
            assert [x for _, part, _ in joined for x in part] == ids
            assert {n for _, _, n in joined} == {len(ids)}
    assert len(texts["40"]) == 2 * len({s for s, _, _ in texts["40"]})
    for parts in sequences.values():
        parts.sort()
        ends = [o + n for o, n in parts]
        assert [o for o, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] <= 512


def test_plan_holds_all_pieces_and_wastes_little():
    rng = np.random.default_rng(5)
    lengths, demand = np.arange(1, 41), rng.integers(0, 400, 40)
    plan = cut_plan(lengths, demand, 64)
    assert (sum(n * c for n, c in plan) == demand).all()
    assert all((lengths * c).sum() <= 64 for _, c in plan)
    assert sum(n for n, _ in plan) <= 1.01 * (lengths * demand).sum() / 64 + 4


def test_no_rows(spark):
    pieces = write_scratch(token_pieces(corpus(spark, []), word_bpe_path()), "pieces")
    assert pack_pieces(pieces).collect() == []
