"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame.

Tokenizer files are read from ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names; every executor must have them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.llm import (
    chat_format, credentials, decontamination, hard_negatives, language_id, near_duplicates, packing, page_text,
    similar_fingerprints, token_alignment, token_counts, top_k_search, toxicity,
)
from caresift.sources.tables import read_table

TOKEN_LIMIT = 512


def _tokenizer(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int) -> Column:
    """Documents kept apart from training, so that a model can be judged on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learnt from the labels of two thirds of the documents."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.filter(~_held_out(3, 1)))
    scored = docs.select("doc_id", _held_out(3, 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_AT).cast("int"))


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's credentials: counts by kind, their places, and a digest of the strong ones."""
    found = credentials.with_credentials(read_table(spark, folder, "documents").select("doc_id", "text"), "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    strong = F.filter("spans", lambda s: s["kind"].isin([rule[0] for rule in credentials.STRONG]))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(credentials.span_list(strong), 256).alias("base_sha256"),
                        credentials.span_list(F.col("spans")).alias("spans"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark texts, and which of them."""
    benchmark = decontamination.Benchmark(read_table(spark, folder, "benchmark"))
    hits = read_table(spark, folder, "documents").select("doc_id", benchmark.hits(F.col("text")).alias("hits"))
    return hits.select("doc_id", F.col("hits.words").alias("n_words"), decontamination.hit_words(F.col("hits")).alias("n_hit"),
                       F.size("hits.items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                       (F.size("hits.runs") > 0).alias("contaminated"))


def identify_languages(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's language, learnt from three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit(docs.filter(~_held_out(4, 2)), _tokenizer("piece_bpe_32k.model", tokenizers))
    return docs.select("doc_id", _held_out(4, 2).alias("held_out"), model.classify(F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.language").alias("lang_pred"), F.col("p.score").alias("score"))


def _in_256ths(vector: str) -> Column:
    """Components as whole numbers of 256ths; null where one is not finite."""
    finite = lambda x: F.when(~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(256 * x))
    return F.transform(vector, lambda x: finite(x.cast("double")))


def mine_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """For every hundredth embedding, its five best positives and the five hardest negatives of each."""
    vectors = embeddings.select("vec_id", "label", _in_256ths("embedding").alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product of components in 256ths, of every fiftieth embedding."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", _in_256ths("embedding").alias("vector"))
    return top_k_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, by shingles of four words, and whether it stands for the group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), width=4, percent=80)


def group_similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of documents with similar ones."""
    return similar_fingerprints.fingerprint_groups(read_table(spark, folder, "documents"), width=3, most=3)


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, folder, "documents")
    count = token_counts.token_count(F.col("text"), _tokenizer("byte_bpe_50k.json", tokenizers))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens line up in each document, and how usual its pairs of tokens are in all documents."""
    rows = token_alignment.align_tokens(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers),
                                        _tokenizer("piece_bpe_32k.model", tokenizers))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.with_agreement(rows.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the result, to compare it with its source."""
    formatted = chat_format.format_conversations(turns)
    back = formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss_text(
        F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").cast("bigint").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's main text and its length."""
    return page_text.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
