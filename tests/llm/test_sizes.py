"""Text operators behave alike for short and very long inputs, and for tables with few rows of a kind."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from gridspark.llm import jobs, quality_rules, toxicity, url_rules
from tests.conftest import data_dir


def _folder(spark, tmp_path, documents, labels):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_quality_is_learned_where_all_but_one_document_are_labelled(spark, tmp_path):
    base = data_dir("sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    documents = spark.read.parquet(f"{base}/documents.parquet").join(labels.select("doc_id"), "doc_id", "left_semi").select("doc_id", "text")
    folder = _folder(spark, tmp_path, documents.unionByName(spark.createDataFrame([(None, "no id")], documents.schema)), labels)
    rows = jobs.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_insults_are_found_within_long_texts():
    """Made-up words, of which two are insults."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(3000)]
    texts, labels = [], []
    for i in range(1200):
        bad = i % 10 == 0
        texts.append(" ".join(rng.choices(words, k=rng.randint(30, 600)) + [rng.choice(["zounds", "knavish"]) for _ in range(3)] * bad))
        labels.append(int(bad))
    model = toxicity.fit(texts, labels)
    telling = toxicity.TellingWords(model)

    def score(text):
        return model.scores[toxicity._weight(np.array([telling[w] for w in toxicity.words_of(text)]), model.chance)]
    for length in (0, 5000, 100_000):
        around = rng.choices(words, k=length)
        assert score(" ".join([*around[:length // 3], "zounds", "knavish", "zounds", *around[length // 3:]])) >= 0.5 > score(" ".join(around))


def test_repeated_windows_of_a_text_of_millions_of_words(spark):
    n = 4_000_000
    rows = spark.range(1).select(F.lit(1).alias("doc_id"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(0), F.lit(n)), lambda i: F.conv(i.cast("string"), 10, 36)), F.lit("0 1 2")).alias("text"))
    (found,) = quality_rules.judge(rows).select("n_words", "n_repeat_words").collect()
    assert tuple(found) == (n + 4, 6)


def test_one_repeated_url_of_many_parts_is_mined_at_once(spark):
    url = "x://bad-site.com/" + "/".join(f"part{i}" for i in range(40))
    rows = [(url, True)] * 30 + [(url.replace("bad", "good"), i % 3 == 0) for i in range(30)] + [(f"x://fine.com/{i}", False) for i in range(300)]
    started = time.time()
    mined = url_rules.mine(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert ("host=bad",) in mined and time.time() - started < 60
    assert not any("host=fine" in rule for rule in mined)
