"""The stages over a small corpus; texts and credentials are made up."""

from collections import Counter

from samples import SCHEMA, corpus, mixed_rows, words
from pyspark.sql import functions as F

import corpus_pipeline
from sidelined.llm.secrets import MASK
from sidelined.sources.storage import write_scratch


def test_stages_drop_mask_and_pack(spark, tmp_path):
    clean = {i: " ".join(words(f"clean {i}", 80 + i, 5000)) for i in range(200, 220)}
    near = clean[205].split()
    near[40] = "Changed"
    rows = mixed_rows() + list(clean.items()) + [(300, clean[200]), (301, " ".join(near))]
    rows += [(302, " ".join(words("key", 90, 5000)) + " password=hunter2222 end")]
    docs = corpus(spark, rows)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = write_scratch(stage(spark, docs, str(tmp_path)), "stage")
        left[name] = docs
        if name != "packing":
            assert docs.columns == before.columns
    copies = {r.doc_id for r in left["exact deduplication"].collect()}
    assert 200 not in copies and {300, 205, 301} <= copies and 21 not in copies
    ids = Counter(r.doc_id for r in left["near deduplication"].collect())
    assert set(clean) - {200} <= set(ids) and max(ids.values()) == 1
    hidden = {r.doc_id: r for r in left["secret scans"].collect()}
    assert hidden[302].text.endswith(f" {MASK} end") and hidden[302].n_chars == len(hidden[302].text)
    assert all(hidden[i].text == clean[i] for i in clean if i in hidden)
    assert {r.doc_id for r in left["packing"].collect()} == set(hidden)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).select(F.count("*")).first()[0] == 0
