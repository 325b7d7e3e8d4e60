"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other corpus
tables. Every stage except the last preserves its input columns, including any extra ones. See `flagfall.llm`
for how nulls, duplicate rows and empty tables are handled.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER [--progress FOLDER]
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from flagfall.llm import (
    corpus,
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    quality_classifier,
)
from flagfall.llm.staging import CheckpointStore, stage
from flagfall.llm.tokenization import Vocabulary
from flagfall.sources.files import Location


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the line-level quality classifier and drop what it rejects. Keeps all rows if there are no labels."""
    return quality_classifier.drop_low_quality(
        docs, quality_classifier.train(docs, corpus.labels(spark, sf_dir))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``. No rows are dropped."""
    return corpus.recompute_lengths(line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Rows with blank text are kept."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Keeps all rows if the benchmark is empty."""
    return decontamination.drop_contaminated(docs, corpus.benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its ids. Null text is one token."""
    return packing.pack_documents(docs, Vocabulary.load(spark))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run`, but checkpoint each stage to ``folder`` so that a rerun resumes after the last completed stage."""
    checkpoints = CheckpointStore.of(
        Location(spark, folder), corpus.version(spark, sf_dir)
    )
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        if not checkpoints.has(name):
            checkpoints.store(name, stage_fn(spark, docs, sf_dir))
        docs = checkpoints.read(name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="an unused path for the packed pieces")
    parser.add_argument(
        "--progress",
        help="a folder that keeps each stage's result; give it again to resume",
    )
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    if options.progress:
        run_with_checkpoints(session, options.corpus, options.progress).write.parquet(
            options.output
        )
    else:
        run(session, options.corpus).write.parquet(options.output)
