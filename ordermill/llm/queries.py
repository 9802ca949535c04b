"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import decontamination, fingerprints, jaccard_join, language, line_dedup, passages, pieces, quality, ranking, repeats, secret_scan, whitening
from ordermill.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's learned quality, and whether it is good enough to keep."""
    docs = documents(spark, data_dir)
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.fit(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % equal four-word shingles."""
    return jaccard_join.near_duplicate_groups(documents(spark, data_dir), words=4, percent=85)


def benchmark_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and how much of it."""
    return decontamination.benchmark_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited text and to the next document."""
    return fingerprints.compare_with_edits(documents(spark, data_dir))


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because a 200-byte string with them starts elsewhere too."""
    cut = repeats.remove_repeated_strings(documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least fifty words that documents share, exactly or nearly."""
    return passages.repeated_passages(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs, model, keep=[F.col("doc_id"), held_out.alias("held_out")])


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return pieces.encoding_digests(documents(spark, data_dir), pieces.default_model())


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranking.rank_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), k=10)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to unit variance."""
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets each document holds and where, with a digest of the certain ones."""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(secret_scan.BASE_KINDS))
    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
