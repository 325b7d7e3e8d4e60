"""Tests for the corpus CLI. The email address and password used here are fake."""

from collections import Counter

import pytest

from flagfall.llm.cli import STEPS, main
from flagfall.llm.training_shards import iter_training_sequences
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_prose,
    write_corpus,
)


def test_steps_apply_in_order_and_preserve_other_columns(spark, tmp_path):
    passage = generate_prose(10, 60)
    benchmark_text = generate_prose(11, 20)
    rows = [
        (1, f"{generate_prose(1, 20)} zb@example.org <{passage}>"),
        (2, f"{generate_prose(2, 20)} password=madeup42 ({passage})"),
    ]
    rows += [
        (3, f"{generate_prose(3, 20)} {benchmark_text}"),
        (4, "too short"),
        (5, None),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, benchmark=[(0, benchmark_text)])
    output_dir = str(tmp_path / "clean")
    main(
        [
            corpus_dir,
            output_dir,
            "--steps",
            "rules",
            "leaks",
            "passages",
            "secrets",
            "personal-data",
        ]
    )

    output_df = spark.read.parquet(output_dir)
    expected_texts = {
        1: f"{generate_prose(1, 20)} [EMAIL] <>",
        2: f"{generate_prose(2, 20)} [SECRET] ()",
    }
    assert output_df.dtypes == make_documents_df(spark, []).dtypes
    assert collect_multiset(output_df, "doc_id", "text", "n_chars") == Counter(
        (n, text, len(text)) for n, text in expected_texts.items()
    )


@pytest.mark.parametrize("name", ["rules", "passages", "secrets", "personal-data"])
def test_step_preserves_schema_on_empty_input(spark, tmp_path, name):
    corpus_dir = write_corpus(spark, tmp_path)
    docs = make_documents_df(spark, [])
    result = STEPS[name].apply(
        docs, *(read(spark, corpus_dir) for read in STEPS[name].reads)
    )
    assert result.dtypes == docs.dtypes and result.collect() == []


def test_sequences_and_shards_contain_same_tokens(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [(1, generate_prose(1, 30))])
    for output_format in ("sequences", "shards"):
        main([corpus_dir, str(tmp_path / output_format), "--store", output_format])
    (sequence,) = spark.read.parquet(str(tmp_path / "sequences")).collect()
    (record,) = iter_training_sequences(str(tmp_path / "shards"))
    token_ids = memoryview(sequence.ids).cast("I").tolist()
    assert len(token_ids) > 30 and record[: len(token_ids)].tolist() == token_ids


def test_rejects_non_empty_output_directory(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path)
    with pytest.raises(FileExistsError):
        main([corpus_dir, corpus_dir])
