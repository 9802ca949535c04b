"""Turns raw documents into token spans in five stages.

Every stage takes what the one before it kept and is written as Parquet before the next one reads
it. All but the last return the columns of ``documents``.

Documents may be long, so the stages have the session send them to Python a thousand at a time.
"""

from __future__ import annotations

from ordermill.llm import decontamination, jaccard_join, line_dedup, pieces, quality
from ordermill.sources.tables import read_table
from ordermill.workspace import fresh_dir
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that the learned quality model calls bad."""
    _in_small_batches(spark)
    return quality.score_quality(docs, quality.fit(docs)).filter("quality >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that three or more documents repeat; every document stays, some without text."""
    _in_small_batches(spark)
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    Rows are told apart by number, as ids may repeat or be null. ``docs`` are read from files, so a row
    gets the same number each time it is read.
    """
    _in_small_batches(spark)
    numbered = docs.withColumn("row_number", F.monotonically_increasing_id())
    groups = jaccard_join.near_duplicate_groups(numbered, id_col="row_number")
    copies = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("row_number"))
    return numbered.join(copies, "row_number", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    _in_small_batches(spark)
    return decontamination.drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every remaining document, each with the byte of the text at which it ends, and the text decoded from them."""
    _in_small_batches(spark)
    return pieces.encode_documents(docs, pieces.default_model(), decode=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
