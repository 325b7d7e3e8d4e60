"""Score documents by the fraction of their text in lines that a conditional random field (CRF) labels good.

Line features are structural rather than lexical, so one model works across several languages.
Scoring needs no shuffle and depends only on the text.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    lit,
    regexp_count,
    xxhash64,
)

from flagfall.llm import corpus
from flagfall.llm.batches import map_texts, iter_slice_bounds
from flagfall.llm.chain_crf import ChainCrf
from flagfall.sources.workspace import materialize

MIN_SCORE = 0.5

# Character classes whose relative frequencies in a line are used as features.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "|/\\<>=_~^",
    "#*$%&@+",
    "()[]{}\"'",
)
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, chars in enumerate(_CHARACTER_KINDS) if chr(byte) in chars), 255
    )
    for byte in range(256)
)
_N_FEATURES = len(_CHARACTER_KINDS) + 8
# The longest chain determines the time per training step, so chains above this length are split.
_MAX_TRAINING_CHAIN_LENGTH = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a sample of at most ``max_documents`` whole documents and ``max_lines`` lines.

    Sampling uses a hash of the id, so it is deterministic. Documents longer than a tenth of ``max_lines``
    are excluded. ``penalty`` is the L2 regularization weight.
    """

    max_documents: int = 8_000
    max_lines: int = 100_000
    penalty: float = 1.0


def is_held_out() -> Column:
    """Return a predicate selecting the third of ids held out for evaluation. It is false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ChainCrf:
    """Fit the line model on the labelled documents that aren't held out.

    Each line inherits its document's label. Documents are concatenated in pairs so that the model sees
    transitions between good and bad text. Null labels are ignored, and conflicting labels resolve to bad.
    With no labels, every text scores 0.5.
    """
    schema = "draw long, version long, good boolean, features array<double>"
    featurized = map_texts(
        _sample_training_docs(docs, labels, config), _featurize_examples, schema
    )
    examples = featurized.toArrow().sort_by(
        [("draw", "ascending"), ("version", "ascending")]
    )
    features = examples["features"].combine_chunks()
    line_counts = features.value_lengths().to_numpy().astype(np.int64) // _N_FEATURES
    line_labels = np.repeat(examples["good"].to_numpy().astype(bool), line_counts)
    chain_starts = np.union1d(
        (np.cumsum(line_counts) - line_counts)[::2],
        np.arange(0, len(line_labels), _MAX_TRAINING_CHAIN_LENGTH),
    )
    chain_lengths = np.diff(chain_starts, append=len(line_labels))
    return ChainCrf.fit(
        features.flatten().to_numpy().reshape(-1, _N_FEATURES),
        chain_lengths,
        line_labels,
        config.penalty,
    )


def score_quality(model: ChainCrf) -> Column:
    """Score ``text``, returning a struct of its ``score`` and each line's probability of being good (``lines``).

    The score is the mean of those probabilities, weighted by line length in bytes including the newline.
    A null or empty text is treated as one empty line.
    """

    def score_slice(texts: pa.Array) -> pa.Array:
        features, line_counts, line_sizes = _featurize_texts(texts.to_pylist())
        line_probs = model.marginals(features, line_counts)
        offsets = np.append(0, np.cumsum(line_counts))
        scores = np.add.reduceat(
            line_probs * line_sizes, offsets[:-1]
        ) / np.add.reduceat(line_sizes, offsets[:-1])
        return pa.StructArray.from_arrays(
            [scores, pa.ListArray.from_arrays(offsets, line_probs)], ["score", "lines"]
        )

    @arrow_udf("score double, lines array<double>")
    def line_quality(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_slice(texts[start:end]) for start, end in iter_slice_bounds(texts)]
        )

    return line_quality(corpus.text().cast("binary"))


def drop_low_quality(
    docs: DataFrame, model: ChainCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, with all their columns."""
    return docs.filter(score_quality(model)["score"] >= min_score)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    train_labels = (
        corpus.aggregate_labels(labels)
        .filter(~is_held_out())
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = (
        train_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(config.max_documents)
    )
    texts = docs.select("doc_id", corpus.text().alias("text")).join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )
    derived_columns = {
        "version": xxhash64("text"),
        "n_lines": regexp_count("text", lit("\n")) + 1,
    }
    examples = materialize(
        texts.distinct()
        .withColumns(derived_columns)
        .filter(col("n_lines") <= config.max_lines / 10)
    )

    sort_keys = ["draw", "version"]
    line_counts = (
        examples.select(*sort_keys, "n_lines")
        .orderBy(*sort_keys)
        .limit(config.max_documents)
    )
    running_totals = line_counts.select(
        *sort_keys,
        F.sum("n_lines").over(Window.orderBy(*sort_keys)).alias("lines_so_far"),
    )
    sample = examples.join(
        broadcast(running_totals.filter(col("lines_so_far") <= config.max_lines)),
        sort_keys,
        "semi",
    )
    return sample.select(*sort_keys, "good", col("text").cast("binary"))


def _featurize_examples(examples: pa.RecordBatch) -> list:
    features, line_counts, _ = _featurize_texts(examples["text"].to_pylist())
    doc_features = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(line_counts)) * _N_FEATURES, features.reshape(-1)
    )
    return [examples["draw"], examples["version"], examples["good"], doc_features]


def _featurize_texts(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line feature matrix, each text's line count and each line's size in bytes."""
    lines_by_doc = [text.split(b"\n") for text in texts]
    lines = [line for doc_lines in lines_by_doc for line in doc_lines]
    features = np.fromiter(
        map(_extract_line_features, lines), (np.float64, _N_FEATURES), len(lines)
    )
    return (
        features,
        np.fromiter(map(len, lines_by_doc), np.int64),
        np.fromiter(map(len, lines), np.int64) + 1,
    )


def _extract_line_features(line: bytes) -> list[float]:
    words = line.split()
    if not words:
        return [0.0] * (_N_FEATURES - 1) + [1.0]
    kinds = line.translate(_KIND_OF_BYTE)
    return [
        *(
            math.sqrt(kinds.count(kind) / len(line))
            for kind in range(len(_CHARACTER_KINDS))
        ),
        math.log(len(line)) / 8,
        math.log(len(line) / len(words)) / 4,
        1 / len(words),
        1 - len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        words[0][:1].islower(),
        words[-1].endswith((b".", b"?", b'"')),
        0.0,
    ]
