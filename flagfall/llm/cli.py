"""Clean a corpus by any of the operators in any order, and store it as documents, sequences or token shards."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flagfall.llm import corpus, quality_classifier
from flagfall.llm.decontamination import drop_contaminated
from flagfall.llm.line_dedup import drop_repeated_lines
from flagfall.llm.near_dedup import drop_near_duplicates
from flagfall.llm.packing import assemble_sequences, pack_documents
from flagfall.llm.quality_rules import drop_rejected
from flagfall.llm.sanitisation import mask_personal_data
from flagfall.llm.secret_scan import mask_secrets
from flagfall.llm.staging import stage
from flagfall.llm.substring_dedup import drop_repeated_passages
from flagfall.llm.tokenization import Vocabulary
from flagfall.llm.training_shards import write_shards
from flagfall.sources.files import Location


class CleaningStep(NamedTuple):
    """A pipeline step. ``apply`` takes the documents and the tables loaded by ``reads``, and preserves the columns."""

    purpose: str
    apply: Callable[..., DataFrame]
    reads: Sequence[Callable[[SparkSession, str], DataFrame]] = ()


def _drop_by_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return drop_rejected(docs, labels, "lang" if "lang" in docs.columns else None)


def _drop_by_classifier(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return quality_classifier.drop_low_quality(
        docs, quality_classifier.train(docs, labels)
    )


STEPS = {
    "classifier": CleaningStep(
        "drop the documents that a line model scores low",
        _drop_by_classifier,
        [corpus.labels],
    ),
    "rules": CleaningStep(
        "drop junk by cutoffs that are calibrated for each language",
        _drop_by_rules,
        [corpus.labels],
    ),
    "leaks": CleaningStep(
        "drop the documents that contain a benchmark item",
        drop_contaminated,
        [corpus.benchmark],
    ),
    "copies": CleaningStep(
        "keep one document of each group of near copies", drop_near_duplicates
    ),
    "lines": CleaningStep(
        "keep each line only in its first document", drop_repeated_lines
    ),
    "passages": CleaningStep(
        "remove every long passage that occurs twice", drop_repeated_passages
    ),
    "secrets": CleaningStep("mask keys, tokens and passwords", mask_secrets),
    "personal-data": CleaningStep(
        "mask identifiers and the terms that reveal them", mask_personal_data
    ),
}


def clean_corpus(
    spark: SparkSession, data_dir: str, steps: Sequence[CleaningStep]
) -> DataFrame:
    """Apply the steps in order to the documents in ``data_dir``, staging each step's output for the next."""
    step_inputs = [[read(spark, data_dir) for read in step.reads] for step in steps]
    docs = corpus.read_documents(spark, data_dir)
    for step, tables in zip(steps, step_inputs):
        docs = stage(step.apply(docs, *tables))
    return corpus.recompute_lengths(docs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, failing fast on a non-empty output directory, a missing table or a missing vocabulary."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("corpus cleaning").getOrCreate()
    output = Location(spark, args.output)
    if output.any_name():
        raise FileExistsError(f"{output.path} is not empty")
    vocabulary = (
        None if args.store == "documents" else Vocabulary.load(spark, args.vocabulary)
    )

    docs = clean_corpus(spark, args.corpus, [STEPS[name] for name in args.steps])
    if args.store == "shards":
        write_shards(docs, output, vocabulary, args.key)
    else:
        output_df = (
            assemble_sequences(pack_documents(docs, vocabulary))
            if args.store == "sequences"
            else docs
        )
        output_df.write.mode("append").parquet(output.path)


def _build_parser() -> ArgumentParser:
    steps_help = "\n".join(
        ["steps:", *(f"  {name:<15}{step.purpose}" for name, step in STEPS.items())]
    )
    parser = ArgumentParser(
        description=__doc__,
        epilog=steps_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, and of labels and benchmark if steps use them",
    )
    parser.add_argument("output", help="a new or empty folder")
    parser.add_argument(
        "--steps",
        nargs="+",
        choices=STEPS,
        default=[],
        metavar="STEP",
        help="what to do, in order",
    )
    parser.add_argument(
        "--store", choices=["documents", "sequences", "shards"], default="documents"
    )
    parser.add_argument(
        "--vocabulary", help="a tokenizer file; by default one in $TOKENIZER_DIR"
    )
    parser.add_argument(
        "--key",
        type=int,
        default=0,
        help="chooses the order of the sequences in shards",
    )
    return parser
