from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from flagfall.llm import quality_classifier, queries
from flagfall.llm.chain_crf import ChainCrf, add_neighbour_features
from flagfall.llm.quality_classifier import TrainingConfig, score_quality, train
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    make_labels_df,
    generate_prose,
    read_stored_rows,
)


def generate_junk_text(seed):
    return " | ".join(generate_prose(seed, 30).upper().split())


ROWS = [
    (
        n,
        "\n".join(
            generate_junk_text(n + k) if n % 4 == 0 else generate_prose(n + k, 30)
            for k in range(1 + n % 5)
        ),
    )
    for n in range(200)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(200)]


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    return train(make_documents_df(spark, ROWS), make_labels_df(spark, LABELS))


def enumerate_labelling_probabilities(crf, features):
    emission_scores = (
        add_neighbour_features(features, np.array([len(features)])) @ crf.weights
    )
    labellings = np.array(list(product((0, 1), repeat=len(features))))
    weights = np.exp(
        labellings @ emission_scores
        + crf.stickiness * (np.diff(labellings) == 0).sum(axis=1)
    )
    return labellings, weights / weights.sum()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 8, 2])
    crf = ChainCrf(tuple(rng.normal(size=9)), 0.8)
    features = rng.normal(size=(14, 2))
    distributions = (
        enumerate_labelling_probabilities(crf, chain)
        for chain in np.split(features, np.cumsum(lengths)[:-1])
    )
    assert crf.marginals(features, lengths) == pytest.approx(
        np.concatenate([probs @ labellings for labellings, probs in distributions])
    )


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    true_crf = ChainCrf((2.0, 0.3, -1.0, 0.0, 0.5, 0.0), 1.0)
    chains = rng.normal(size=(4000, 4, 1))
    distributions = (
        enumerate_labelling_probabilities(true_crf, chain) for chain in chains
    )
    labels = np.concatenate(
        [rng.choice(labellings, p=probs) for labellings, probs in distributions]
    ).astype(bool)
    fitted_crf = ChainCrf.fit(
        chains.reshape(-1, 1), np.full(4000, 4), labels, penalty=0.01
    )
    assert (*fitted_crf.weights, fitted_crf.stickiness) == pytest.approx(
        (*true_crf.weights, true_crf.stickiness), abs=0.2
    )


def test_score_is_length_weighted_mean_of_line_probabilities(spark, model):
    lines = [
        generate_prose(500, 40),
        generate_prose(501, 90),
        generate_junk_text(502),
        generate_junk_text(503),
        generate_junk_text(504),
        generate_prose(505, 40),
        generate_prose(506, 30),
    ]
    score, line_probs = (
        make_documents_df(spark, [(1, "\n".join(lines))])
        .select(score_quality(model))
        .first()[0]
    )
    assert [round(prob) for prob in line_probs] == [1, 1, 0, 0, 0, 1, 1]
    assert score == pytest.approx(
        np.average(line_probs, weights=[len(line.encode()) + 1 for line in lines])
    )


def test_training_ignores_row_order_and_held_out_null_and_duplicate_labels(
    spark, model
):
    modified_labels = [
        (n, 1 - quality if is_held_out(n) else quality) for n, quality in LABELS
    ] * 2
    docs = make_documents_df(spark, [*ROWS[::-1], *ROWS[:9], *EDGE_CASE_ROWS])
    assert (
        train(
            docs,
            make_labels_df(
                spark, [*modified_labels, (None, 0), (9005, None), (77777, 0)]
            ),
        )
        == model
    )


@pytest.mark.parametrize(
    ("training", "most_lines"),
    [(TrainingConfig(max_documents=6), 30), (TrainingConfig(max_lines=50), 50)],
)
def test_training_sample_respects_size_limits(spark, monkeypatch, training, most_lines):
    monkeypatch.setattr(ChainCrf, "fit", lambda features, *_: len(features))
    assert (
        most_lines / 5
        <= train(
            make_documents_df(spark, ROWS), make_labels_df(spark, LABELS), training
        )
        <= most_lines
    )


def test_trains_on_and_scores_edge_case_rows(spark):
    docs = make_documents_df(spark, ROWS + EDGE_CASE_ROWS)
    fitted_model = train(
        docs,
        make_labels_df(
            spark, [*LABELS, *((n, 1) for n, _ in EDGE_CASE_ROWS), (9002, 0)]
        ),
    )
    scores = (
        make_documents_df(spark, EDGE_CASE_ROWS)
        .select(score_quality(fitted_model)["score"])
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for (score,) in scores
    )
    assert all(
        a == b
        for a, b in pairwise(
            score for score, (_, text) in zip(scores, EDGE_CASE_ROWS) if not text
        )
    )
    filtered_docs = quality_classifier.drop_low_quality(
        make_documents_df(spark, ROWS[:4]), fitted_model
    )
    assert collect_multiset(filtered_docs) == collect_multiset(
        make_documents_df(spark, ROWS[1:4])
    )


def test_keeps_all_rows_when_trained_without_labels(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    assert collect_multiset(
        quality_classifier.drop_low_quality(
            docs, train(docs, make_labels_df(spark, []))
        )
    ) == collect_multiset(docs)


def test_per_class_recall_on_held_out_sample_documents(spark, sample):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, sample).collect()
    }
    assert all(
        row.held_out == is_held_out(n) and row.predicted == (row.score >= 0.5)
        for n, row in predictions.items()
    )
    for label in (0, 1):
        held_out_ids = [
            n
            for n, quality in read_stored_rows(sample, "labels")
            if quality == label and is_held_out(n)
        ]
        assert np.mean([predictions[n].predicted == label for n in held_out_ids]) >= 0.9
