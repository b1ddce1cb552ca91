"""The operators applied to the tables of a folder: each job takes (spark, base_dir).

The folder holds ``documents`` (doc_id, text), ``pages`` (page_id, url, html) and ``labels``
(doc_id, quality, toxic) as ``<name>.parquet``.  Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import (centroids, fingerprints, merkle, ngram_join, packing, piece_tokenizer, quality_model,
                           quality_rules, sketch_dedup, token_files, toxicity, url_rules, warc)

#: Rows of either kind on which the quality model is fitted, and labelled rows for toxicity.
QUALITY_SAMPLE, TOXICITY_SAMPLE = 10_000, 6_000


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document lies in the part that is kept for measuring a model, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _texts(documents: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """Texts of at most ``most`` of the ids, taken in order of a hash; so few ids can be sent to every task."""
    few = ids.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(few), "doc_id")


def fit_toxicity(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    labels = _table(spark, base_dir, "labels").where(~_held_out(5, 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    return toxicity.fit_rows(_texts(_table(spark, base_dir, "documents"), labels, TOXICITY_SAMPLE), TOXICITY_SAMPLE)


def token_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token sequences and read back where each lies and its checksum."""
    files = token_files.write_token_files(_table(spark, base_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(files)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the labels held out of the fit."""
    found = toxicity.judge(_table(spark, base_dir, "documents"), fit_toxicity(spark, base_dir))
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's url, by rules learned from two kinds of labels: whether the host has a
    spam word, and for the other pages whether the document whose number the path holds is toxic or of low
    quality.  They are learned apart, since only some pages have such a document."""
    pages, labels = _table(spark, base_dir, "pages"), _table(spark, base_dir, "labels").dropDuplicates(["doc_id"])
    number = F.expr(r"try_cast(regexp_extract(url, '://[^/?#]*/[^?#]*?([0-9]+)', 1) as long)")
    spam = url_rules.has_spam_word(F.col("url"))
    by_host = pages.select("url", spam.alias("blocked"))
    by_document = pages.where(~spam).select("url", number.alias("doc_id")).join(labels, "doc_id").select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    return url_rules.judge(pages, [*url_rules.mine(by_host), *url_rules.mine(by_document)])


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and read back the headers of their records."""
    listed = warc.write_archives(_table(spark, base_dir, "pages"))
    return warc.read_archives(spark, listed, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rule_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    return quality_rules.judge(_table(spark, base_dir, "documents"))


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited ones, and how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, base_dir, "documents"))


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece model and decode them again."""
    path = _tokenizer("piece_bpe_32k.model")
    piece_tokenizer.verify(path, ["", " two  spaces ", "naïve 日本 🙂\n\ttab", "<s> 12,5 % </s>"])
    return piece_tokenizer.encode_and_decode(_table(spark, base_dir, "documents"), path)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from documents labelled good and from unlabelled ones (where these are
    few, from those labelled bad), with a quarter of the labels held out of the fit."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    good, bad = (labels.where(~_held_out(4, 2) & (F.col("quality") == label)).select("doc_id") for label in (1, 0))
    unlabelled = documents.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti")
    samples = [quality_model.feature_rows(_texts(documents, ids, QUALITY_SAMPLE)) for ids in (good, bad, unlabelled)]
    score = quality_model.score_column(quality_model.fit_samples(*samples), F.col("text"))
    return documents.select("doc_id", _held_out(4, 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return ngram_join.near_duplicates(_table(spark, base_dir, "documents"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest of 40 centroids for every vector, after five rounds."""
    return centroids.cluster(_table(spark, base_dir, "embeddings"))


def manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest over all documents, and the proof of each; half of them are checked with their line
    breaks removed, which must be found out where there are any."""
    documents = _table(spark, base_dir, "documents")
    even = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    joined_lines = F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle.prove(merkle.build(documents, claims={"text": joined_lines})).withColumnRenamed("key", "doc_id")


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents near duplicates connect, and the one of each class to keep."""
    return sketch_dedup.near_duplicates(_table(spark, base_dir, "documents"))
