"""The pipeline on made-up documents: each stage's decisions take effect."""

import random

import corpus_pipeline
from made_up import SCHEMA, corpus, prose


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    rows = [r for r in corpus(n=60) if r[0] is not None]
    passage, text = prose(rng, 30), prose(rng, 120)
    rows += [(500, text, "en", "s", 1), (501, text, "en", "s", 1), (502, passage + prose(rng, 100), "en", "s", 1), (503, prose(rng, 90), None, "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema == docs.schema, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in found]
    assert len(ids) == len({*ids}) and {500, 503} <= {*ids} and not {501, 502} & {*ids}
    assert all(r.piece_ids and r.text for r in found)
