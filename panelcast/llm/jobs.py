"""Corpus jobs: each applies one operator to a whole landed table.

The tables ``documents``, ``labels``, ``pages`` and ``embeddings`` lie in one
folder as ``<name>.parquet``.  Tokenizer files are read from ``tokenizers``, by
default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, host_rules, html_text, infilling, jaccard, lines, packing, passages, simhash, token_store, topk, toxicity
from panelcast.session import output_dir, read_table

TOXIC_FROM = 0.7


def _file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner-product matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return topk.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents, also with small changes."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, one row a piece."""
    pieces = packing.pack_examples(read_table(spark, folder, "documents"), _file(tokenizers, "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The corpus written as a compact token store, and what reading it back gives for each document."""
    path = output_dir(spark, "token-store")
    token_store.write_token_store(read_table(spark, folder, "documents"), _file(tokenizers, "word_bpe_49k.json"), path)
    return token_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return read_table(spark, folder, "pages").select("page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, with digests of both."""
    ranks = byte_bpe.RankFile(spark.sparkContext, _file(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model from the labelled documents that are not held out for testing it."""
    docs = read_table(spark, folder, "documents").where(~_held_out(F.col("doc_id"))).select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    # A bounded sample of the examples is small enough to send to every task, so no text is shuffled.
    examples = labels.where("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(toxicity.MAX_TOXIC)
    return toxicity.train_toxicity(docs.join(F.broadcast(examples), "doc_id", "left_semi"), docs, prior)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out from training."""
    scored = read_table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        toxicity_model(spark, folder).score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the boilerplate lines that many sites share."""
    return lines.drop_boilerplate_lines(read_table(spark, folder, "documents"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and the verdict of its own and its host's failures."""
    return host_rules.judge_documents(read_table(spark, folder, "documents"))


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    made = infilling.fill_in_middle(read_table(spark, folder, "documents"))
    prefix, middle, _ = infilling.parts(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        F.length(prefix).cast("long").alias("prefix_chars"),
        F.length(middle).cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of five-word shingles and the group of similar texts of every document."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"))
