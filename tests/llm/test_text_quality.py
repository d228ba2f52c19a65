import itertools
import re

import numpy as np
import pytest
from samples import corpus, mixed_rows, words

from sidelined.llm.corpus import read_corpus
from sidelined.llm.line_model import FEATURES, LineModel, Lines, untrained
from sidelined.llm.text_quality import fit_line_model, keep_good_documents, rate_documents
from sidelined.llm.words import WORD

LINES = "a b c\n\n a b c\na b c\n#* $%\n"


def counts(text):
    text = text or ""
    ws = re.findall(WORD, text)
    windows = [tuple(ws[i : i + 8]) for i in range(len(ws) - 7)]
    often = {w for w in windows if windows.count(w) > 1} if len(ws) < 3000 else set()
    covered = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 8)}
    filled = [x for x in text.split("\n") if re.search(WORD, x)]
    failed = len(ws) < 20 or 100 * len(covered) > 30 * len(ws)
    return (len(ws), sum(map(len, ws)), len(re.findall("[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(covered), failed)


def test_counts_same_as_plain_python(spark):
    rows = mixed_rows() + [(70, LINES), (71, "a b c"), (72, "\n" + LINES * 9), (73, " ".join(words(1, 12) * 2 + words(2, 90)))]
    got = rate_documents(corpus(spark, rows), untrained()).collect()
    assert sorted((repr(r.doc_id), *r[1:7]) for r in got) == sorted((repr(d), *counts(t)) for d, t in rows)
    assert all(r.kept != r.base_failed for r in got)


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(3)
    model = LineModel(rng.normal(size=(FEATURES, 2)), rng.normal(size=(2, 2)))
    text = np.repeat([0, 1, 3], [6, 1, 4])
    features = rng.normal(size=(11, FEATURES))
    got = model.label(Lines(text, np.ones(11), np.zeros(11), features))
    for t in (0, 1, 3):
        scores = features[text == t] @ model.weights

        def value(path):
            return sum(scores[i, y] for i, y in enumerate(path)) + sum(model.moves[a, b] for a, b in zip(path, path[1:]))

        assert tuple(got[text == t]) == max(itertools.product((0, 1), repeat=len(scores)), key=value)


def test_accuracy_on_documents_not_trained_on(spark, data_root):
    docs, labels = (read_corpus(spark, f"{data_root}/sf0.01", t) for t in ("documents", "labels"))
    labels = labels.where("quality is not null")
    model = fit_line_model(docs.where("doc_id % 2 = 0"), labels)
    rated = rate_documents(docs.where("doc_id % 2 = 1"), model).where("not base_failed").join(labels, "doc_id")
    seen = [(r.kept, r.quality) for r in rated.collect()]
    good = [kept for kept, quality in seen if quality == 1]
    assert np.mean(good) > 0.98
    assert np.mean([kept == (quality == 1) for kept, quality in seen]) > 0.95


def test_share_of_content_lines_decides(spark):
    def text(seed, content):  # made-up lines of prose and of menus, in stretches of ten
        lines = []
        for i in range(100):
            prose = " ".join(words(f"{seed} {i}", 12))
            lines.append(prose if i // 10 < content // 10 else " | ".join(["#", *words(f"{seed} menu {i}", 10), "$"]))
        return "\n".join(lines)

    rows = [(i, text(i, 100)) for i in range(60)] + [(100 + i, text(i, 20 + i)) for i in range(20)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows], "doc_id long, quality int")
    model = fit_line_model(corpus(spark, rows), labels)
    rated = rate_documents(corpus(spark, [(n, text("new", n)) for n in (0, 30, 70, 100)]), model).collect()
    assert {r.doc_id: r.kept for r in rated} == {0: False, 30: False, 70: True, 100: True}
    for r in rated:
        in_prose = 12 * r.doc_id / r.n_words
        assert abs(r.content_share - in_prose) < 0.05


@pytest.mark.parametrize("lines", [300_000, 900])
def test_learns_from_lines_far_down_in_long_texts(spark, lines):
    def body(seed):
        return "\n".join(" ".join(words(f"{seed} {i}", 12)) for i in range(120))

    def footer(seed):
        return "\n".join(" | ".join(["#", *words(f"{seed} footer {i}", 5), "$"]) for i in range(120))

    rows = [(i, body(i)) for i in range(60)] + [(100 + i, body(i) + "\n" + footer(i)) for i in range(15)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows], "doc_id long, quality int")
    model = fit_line_model(corpus(spark, rows), labels, lines=lines)
    rated = rate_documents(corpus(spark, [(1, body("new")), (2, footer("new"))]), model).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in rated} == {1: (False, True), 2: (False, False)}


@pytest.mark.parametrize("rows", [[], mixed_rows()])
def test_without_labels_the_base_rules_decide(spark, rows):
    docs = corpus(spark, rows)
    model = fit_line_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    left = keep_good_documents(docs, model)
    assert left.columns == docs.columns
    assert sorted(repr(r.doc_id) for r in left.collect()) == sorted(repr(d) for d, t in rows if not counts(t)[-1])
