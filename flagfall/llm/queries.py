"""Run each corpus operator with production settings on a directory of tables and summarise the results per document.

Texts and token ids are reported as digests. The underlying operators return them in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from flagfall.llm import (
    corpus,
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    sanitisation,
    secret_scan,
    substring_dedup,
    training_shards,
)
from flagfall.llm.expressions import format_spans
from flagfall.llm.tokenization import Vocabulary
from flagfall.sources.workspace import create_temp_dir


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates from earlier documents, and hash the remaining text."""
    docs = corpus.read_documents(spark, data_dir).select(
        "doc_id", corpus.text().alias("text")
    )
    return line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs)).select(
        "row.doc_id",
        col("n_lines").cast("long"),
        col("n_dropped").cast("long"),
        sha2("row.text", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's canonical document."""
    groups = near_dedup.find_near_duplicate_groups(
        corpus.read_documents(spark, data_dir)
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return decontamination.build_contamination_report(
        corpus.read_documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a line model trained without the held-out labels."""
    docs = corpus.read_documents(spark, data_dir)
    model = quality_classifier.train(docs, corpus.labels(spark, data_dir))
    score = quality_classifier.score_quality(model)["score"]
    scored = docs.select(
        "doc_id",
        quality_classifier.is_held_out().alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality_classifier.MIN_SCORE).cast("int")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards to a temporary directory, then read back every record."""
    shard_dir = create_temp_dir(spark, "shards")
    training_shards.write_shards(
        corpus.read_documents(spark, data_dir), shard_dir, Vocabulary.load(spark)
    )
    records = (
        training_shards.read_sequences(shard_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return records.join(training_shards.read_provenance(shard_dir), "slot")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of PII and terms that reveal it, with a digest of the sanitised text."""
    sanitised = sanitisation.sanitise(corpus.read_documents(spark, data_dir))
    with_digest = sanitised.withColumn("sanitised_sha256", sha2("text", 256)).drop(
        "text"
    )
    return _build_span_report(with_digest, personal_data.PII_KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans that match a known secret pattern or have high entropy."""
    return _build_span_report(
        secret_scan.find_secrets(corpus.read_documents(spark, data_dir)),
        list(secret_scan.SECRET_PATTERNS),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in sequences of 2,048 tokens."""
    return packing.pack_documents(
        corpus.read_documents(spark, data_dir), Vocabulary.load(spark)
    ).drop("ids")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules calibrated for its language."""
    evaluated = quality_rules.apply_rules(
        corpus.read_documents(spark, data_dir), corpus.labels(spark, data_dir), "lang"
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated substrings, and hash the remaining text."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return substring_dedup.remove_repeated_substrings(
        corpus.read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the pattern-matched spans, then all spans as text and any remaining columns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        *detections.drop("doc_id", "spans").columns,
    )
