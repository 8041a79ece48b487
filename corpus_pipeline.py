"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept, with the columns
``doc_id, text, lang, source, n_chars``, and decides on all of them.  Stages are
written to the shared folder and read again, so that a later failure repeats none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import line_dedup, mixing, ngram_join, packing, quality_classifier
from roadpulse.llm.queries import rotating_weights, tokenizer_file
from roadpulse.llm.staging import stage
from roadpulse.llm.text import word_count

# Documents that are more likely bad than good go.
LEAST_QUALITY = 0.5
# Python workers serve all stages in turn, so packing leaves them little to keep.
REMEMBERED_WORDS = 100_000
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, does not reject."""
    model = quality_classifier.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.score(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*COLUMNS)


def drop_source_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    cleaned = line_dedup.drop_repeated_lines(docs, host="source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies; one without an id only if none has any.

    Rows are told apart by a number of their own, as ids may be missing or repeated.
    """
    rows = stage(docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()), "pipeline-rows")
    linked = stage(
        ngram_join.join_near_copies(rows.select("row", "text"), key="row").where(F.col("n_links") > 0)
        .join(rows.select("row", "doc_id"), "row"),
        "pipeline-linked",
    )
    first = linked.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    others = stage(linked.join(first.select("first.row"), "row", "left_anti").select("row"), "pipeline-copies")
    return rows.join(others, "row", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, by words and weights of the sources."""
    sized = docs.select(*COLUMNS, word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(sized, rotating_weights(docs)).where(F.col("repetitions") > 0)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repetitions")))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048, with a checksum of each piece's ids."""
    pieces = packing.cut_documents(docs.select("doc_id", "text"), tokenizer_file(), remembered=REMEMBERED_WORDS)
    return packing.pack(stage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pipeline-pieces"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_source_boilerplate),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
