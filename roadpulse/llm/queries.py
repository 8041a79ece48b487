"""The operators applied to whole tables, with production settings.

Every function takes the session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadpulse.llm import (
    language_id, lexical_search, line_dedup, mixing, ngram_join, packing, quality_classifier, quality_rules, resampling,
    suffix_dedup, topk_search, toxicity,
)
from roadpulse.llm.staging import stage
from roadpulse.llm.text import word_count


# Rows of this remainder are kept from training, so that results can be judged on them.
HELD_OUT_REMAINDER = 2
# Texts that score at least this much count as good, and as toxic.
GOOD_QUALITY = 0.7
TOXIC_FROM = 0.3


def held_out(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER


def tokenizer_file() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    pages = _read(spark, data_dir, "pages")
    texts = stage(
        pages.select("page_id", line_dedup.host_of(F.col("url")).alias("host"), line_dedup.html_text(F.col("html")).alias("text")),
        "page-texts",
    )
    return line_dedup.drop_repeated_lines(texts)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the adaptive quality rules for every document."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    judged = quality_rules.apply_quality_rules(docs)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings closest to every fiftieth one, by integer inner product."""
    vectors = stage(
        _read(spark, data_dir, "embeddings")
        .select("vec_id", topk_search.integer_weights(F.col("embedding")).alias("weights")),
        "search-weights",
    )
    return topk_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def rotating_weights(docs: DataFrame) -> DataFrame:
    """One row per source, in order of code points and NULL last, with the weights 1, 2, 3, 1, ..."""
    rank = F.row_number().over(W.orderBy(F.col("source").isNull(), "source"))
    return docs.select("source").distinct().withColumn("weight", (rank - 1) % 3 + 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix takes of every document; sources weigh 1, 2, 3, repeating."""
    sizes = stage(
        _read(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes"
    )
    mixed = mixing.mix(sizes, rotating_weights(sizes), max_epochs=3.0)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("repetitions") * F.col("size")).alias("taken"), "repetitions"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.cut_documents(docs, tokenizer_file(), length=2048)
    pieces = stage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pack-pieces")
    return packing.pack(pieces, length=2048).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    models = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = quality_classifier.score(docs, quality_classifier.train(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return ngram_join.join_near_copies(_read(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    kept = suffix_dedup.remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their terms."""
    index = lexical_search.build_index(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return lexical_search.search(index, _read(spark, data_dir, "benchmark"), k=10).select("item_id", "rank", "doc_id", "score")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark; the others have no rank."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    gains = resampling.bucket_gains(resampling.bucket_counts(docs), resampling.bucket_counts(_read(spark, data_dir, "benchmark")))
    weighted = docs.select("doc_id", resampling.target_weight(F.col("text"), gains).alias("w")).select("doc_id", "w.*")
    return resampling.draw(weighted).select("doc_id", "n_features", "weight", "score", "rank")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from three quarters of the labelled ones."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.train(docs, labels)
    judged = docs.select("doc_id", toxicity.judge(F.col("text"), model, TOXIC_FROM).alias("found")).select("doc_id", "found.*")
    return judged.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_sentences",
    )
