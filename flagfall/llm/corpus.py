"""Corpus table readers, and the document key that lets operators reference a document without its text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    length,
    lit,
    nullif,
    struct,
    xxhash64,
)

from flagfall.sources.files import Location

# ``id`` is the doc_id with a sentinel for null. ``version`` is a text hash that distinguishes texts sharing an id.
KEY_COLUMNS = ["id", "version"]
KEY_SCHEMA = "id long, version long"

_NULL_ID_SENTINEL = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from the training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def version(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint that changes when any of the three tables is overwritten or appended to."""
    tables = (
        Location(spark, data_dir) / f"{name}.parquet"
        for name in ("documents", "labels", "benchmark")
    )
    return "\n".join(f"{table.uri_path} {table.version()}" for table in tables)


def text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def key() -> list[Column]:
    """Return the expressions that compute `KEY_COLUMNS` from a document row."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [non_null_id.alias("id"), xxhash64(text()).alias("version")]


def doc_id(column: str = "id", alias: str = "doc_id") -> Column:
    """Convert a key's ``id`` back to its doc_id, restoring nulls."""
    return nullif(col(column), lit(_NULL_ID_SENTINEL)).alias(alias)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `KEY_COLUMNS` and a non-null ``text``."""
    return docs.select(*key(), text().alias("text"))


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select `KEY_COLUMNS` and ``text`` as UTF-8 bytes."""
    return docs.select(*key(), text().cast("binary").alias("text"))


def wrap_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `KEY_COLUMNS` and nest the input in a ``row`` struct to avoid name collisions with operator columns."""
    return docs.select(*key(), struct("*").alias("row"))


def unwrap_with_text(keyed_docs: DataFrame, new_text: Column) -> DataFrame:
    """Unwrap the rows produced by `wrap_keyed_rows`, replacing their text with ``new_text``."""
    return keyed_docs.select(
        col("row").withField("text", new_text).alias("row")
    ).select("row.*")


def recompute_lengths(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def aggregate_labels(raw_labels: DataFrame) -> DataFrame:
    """Return one row per labelled ``doc_id``, with ``good`` true if all its labels are 1. Nulls are ignored."""
    valid_labels = raw_labels.select("doc_id", "quality").dropna()
    return valid_labels.groupBy("doc_id").agg(
        bool_and(col("quality") == 1).alias("good")
    )
