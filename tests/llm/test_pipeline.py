"""The corpus pipeline against its operators applied one by one."""

from __future__ import annotations

import corpus_pipeline
from gridspark.llm import jobs, ngram_join, quality_rules, toxicity
from tests.conftest import data_dir


def test_each_stage_drops_what_its_operator_rejects(spark):
    base = data_dir("sf0.001")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    ids = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}
    left = documents
    keepers = [lambda d: toxicity.judge(d, jobs.fit_toxicity(spark, base)).where("predicted = 0"),
               lambda d: quality_rules.judge(d).where("kept"),
               lambda d: ngram_join.near_duplicates(d).where("doc_id = class_id")]
    for (_, stage), keep in zip(corpus_pipeline.STAGES, keepers):
        kept = stage(spark, left, base)
        assert kept.columns == documents.columns and ids(kept) == ids(keep(left))
        left = spark.createDataFrame(kept.collect(), documents.schema)
    assert 0 < left.count() < documents.count()
    packed = corpus_pipeline.run(spark, base)
    assert ids(packed) == ids(left) and packed.agg({"offset": "min"}).first()[0] == 0
