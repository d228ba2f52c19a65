"""Small corpora made up for the tests: invented words, with nulls, empty and long texts, copies and repeated rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept boolean"


def words(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def corpus(spark, rows):
    """A documents table with two extra columns whose names clash with result columns."""
    data = [(i, t, "en", None if i == 3 else "made-up", None if t is None else len(t), -1, None) for i, t in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def mixed_rows():
    shared = " ".join(words("shared", 60))
    rows = [(i, " ".join(words(i, 20 * i))) for i in range(12)]
    rows += [(20, None), (21, ""), (22, " \n\t "), (None, "no id here"), (23, "x" * 5000), (24, "é ü ß z")]
    rows += [(30 + i, " ".join(words(100 + i, 30)) + "\n" + shared + "  tail " + str(i)) for i in range(5)]
    rows += [(40, rows[9][1]), (41, rows[9][1]), (42, " ".join(words(7, 30000, 9000)))]
    return rows + [(40, rows[9][1])]
