import inspect
from unittest.mock import Mock

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flagfall.llm import packing, queries
from flagfall.llm.tokenization import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    mutate_text,
    items,
    generate_prose,
    write_corpus,
)

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    footer = generate_prose(500, 12)
    benchmark_text = generate_prose(501, 24)
    rows = [
        (
            n,
            (
                generate_prose(n, 80)
                if n % 4
                else generate_prose(n, 80).replace(" ", "### ")
            ),
        )
        for n in range(60)
    ]
    rows += [
        (100, f"{generate_prose(100, 50)}\n{footer}"),
        (101, f"{generate_prose(101, 50)}\n{footer}"),
    ]
    rows += [
        (102, mutate_text(generate_prose(1, 80), 1, 0)),
        (103, f"{generate_prose(103, 300)} {benchmark_text}"),
        *EDGE_CASE_ROWS,
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n % 4 > 0)) for n in range(60)],
        [(0, benchmark_text)],
    )

    results = []
    original_stage = corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda df: results.append(original_stage(df)) or results[-1],
    )
    assert corpus_pipeline.run(spark, corpus_dir) is results[-1]
    assert [result.dtypes for result in results[:-1]] == [
        make_documents_df(spark, []).dtypes
    ] * 4

    good_ids = {n for n in range(60) if n % 4} | {100, 101, 102, 103}
    ids_by_stage = [
        [doc_id for (doc_id,) in result.select("doc_id").collect()]
        for result in results
    ]
    assert [set(ids) & set(range(200)) for ids in ids_by_stage] == [
        good_ids,
        good_ids,
        good_ids - {102},
        *[good_ids - {102, 103}] * 2,
    ]
    assert [ids.count(9006) for ids in ids_by_stage] == [2, 2, 1, 1, 1] and {
        None,
        9005,
        9007,
    } <= set(ids_by_stage[-1])
    without_footer = collect_multiset(
        results[1].filter("doc_id = 101"), "text", "n_chars", "version"
    )
    assert list(without_footer) == [
        (generate_prose(101, 50), len(generate_prose(101, 50)), "unrelated")
    ]


def test_assembles_sequences_from_final_stage_output_alone(spark, empty_corpus):
    texts = [generate_prose(1, 80), generate_prose(2, 20)]
    packed = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, enumerate(texts)), empty_corpus
    )
    (sequence,) = packing.assemble_sequences(packed).collect()
    tokenizer = Tokenizer.from_str(Vocabulary.load(spark).definition.value)
    expected = [
        token
        for text in texts
        for token in (*tokenizer.encode(text, add_special_tokens=False).ids, 0)
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


def test_resumes_from_last_checkpoint_and_rejects_changed_inputs(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(spark, tmp_path / "corpus", EDGE_CASE_ROWS)
    checkpoint_dir = str(tmp_path / "progress")
    first_stage = Mock(side_effect=lambda spark, docs, _: docs.filter("doc_id > 0"))
    failing_stage = Mock(
        side_effect=lambda spark, docs, _: docs.filter(
            "assert_true(doc_id != 9007, 'stopped') IS NULL"
        )
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, checkpoint_dir)

    second_stage = Mock(
        side_effect=lambda spark, docs, _: docs.filter("text IS NOT NULL")
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    for _ in range(2):
        assert collect_multiset(
            corpus_pipeline.run_with_checkpoints(spark, corpus_dir, checkpoint_dir)
        ) == collect_multiset(make_documents_df(spark, EDGE_CASE_ROWS[1:9]))
    assert first_stage.call_count == second_stage.call_count == 1

    items(spark, [(1, "a further item")]).write.mode("append").parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, checkpoint_dir)


@pytest.mark.parametrize(
    "job", [*QUERIES, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.repeated_lines, queries.benchmark_leaks, queries.rule_verdicts]
)
def test_array_expressions_handle_very_long_documents(spark, tmp_path, query):
    lines = [f"line number {n}" for n in range(100_000)]
    rows = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    assert (
        len(
            query(
                spark,
                write_corpus(
                    spark, tmp_path, rows, benchmark=[(0, generate_prose(0, 9))]
                ),
            ).collect()
        )
        == 2
    )
