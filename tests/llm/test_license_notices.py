import re

import pytest
from samples import corpus, mixed_rows, words

from sidelined.llm.license_notices import scan_licenses
from sidelined.llm.license_templates import GRANTS, NOTICES, PHRASES

MIT = NOTICES[0][1]


def lower_words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_scan(text, templates=(*GRANTS, *NOTICES)):
    found = lower_words(text)
    places = [
        (i, label) for p, label in PHRASES.items() for i in range(len(found)) if found[i : i + len(p.split())] == p.split()
    ]
    base, labels, score = {label for _, label in places}, set(), 0.0
    for label, template in templates:
        wanted = lower_words(template)
        span = 16 if len(wanted) <= 16 else 128
        for at in range(0, len(found), span):
            share = len(set(wanted) & set(found[at : at + 2 * span])) / len(set(wanted))
            if share >= 0.8:
                labels.add(label)
                score = max(score, share)
    at = [i for i, _ in places]
    return (len(found), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | labels)), round(score, 9))


def license_rows():
    """Made-up documents around real notices: whole, wrapped, changed a little, cut short, or with their words scattered."""
    mit = MIT.split()
    rows = [
        (100, "RELEASED under the MIT License. " + " ".join(words(1, 70)) + " mit license, Apache-License"),
        (101, " ".join(words(2, 200)) + "\n" + "\n# ".join(MIT.split("\n")) + " ".join(words(3, 50))),
        (102, " ".join(mit[:30] + words(4, 8) + mit[36:])),
        (103, " ".join(mit[: len(mit) // 2])),
        (104, " ".join(w for m in mit for w in [m, *words(m, 9)])),
        (105, "mit work \u212aind LİCENSE general\npublic\tlicense/general public license"),
        (106, "work licensed by nc under cc 4 of 0"),
        (107, "license " * 3000 + "mit"),
        (108, " ".join(words(5, 15) + GRANTS[1][1].split() + words(6, 20))),
    ]
    return rows + [(100, "another text, Apache License"), (None, MIT), (100, rows[0][1])]


@pytest.mark.parametrize("rows", [mixed_rows() + license_rows(), []])
def test_equals_plain_scan(spark, rows):
    got = scan_licenses(corpus(spark, rows)).collect()
    found = [(repr(r.doc_id), r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, round(r.score, 9))
             for r in got]
    assert sorted(found, key=repr) == sorted([(repr(d), *plain_scan(t)) for d, t in rows], key=repr)


def test_templates_of_ones_own(spark):
    rows = [(1, "all rights are kept by the made up club"), (2, "all rights are with nobody")]
    got = scan_licenses(corpus(spark, rows), [("own", "All rights kept by the club")], {"made up": "joke"}).collect()
    assert {r.doc_id: (r.base_labels, r.labels, r.score) for r in got} == {1: ("joke", "joke,own", 1.0), 2: ("", "", 0.0)}
    with pytest.raises(ValueError):
        scan_licenses(corpus(spark, rows), [("empty", "...")])
