"""Turn a folder's raw documents into packed training sequences.

Toxic documents go, one of each group of near copies stays, documents with
benchmark passages go, credentials are blacked out, and the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.llm import credentials, decontamination, near_duplicates, packing, toxicity
from caresift.session import stored, stored_alone
from caresift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, learnt from the folder's labels, finds toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(F.col("text")) < toxicity.REJECT_AT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of repeated rows."""
    dropped = stored_alone(lambda: near_duplicates.near_duplicate_groups(docs).filter("NOT kept").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more words in a row of a benchmark text, or a whole shorter one."""
    benchmark = decontamination.Benchmark(read_table(spark, sf_dir, "benchmark"))
    return docs.filter(F.size(benchmark.hits(F.col("text"))["runs"]) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials inside texts by a mark; every document stays."""
    found = credentials.with_credentials(docs, "_spans")
    clean = found.withColumn("text", credentials.redacted(F.col("text"), F.col("_spans")))
    return clean.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in training sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored_alone(lambda stage=stage, docs=docs: stage(spark, docs, sf_dir))
    return docs
