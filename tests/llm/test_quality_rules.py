import math
import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql.functions import col, when

from flagfall.llm import quality_rules, queries
from flagfall.llm.quality_rules import RiskLimit
from flagfall.sources.workspace import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    make_labels_df,
    generate_prose,
    read_stored_rows,
)

QUALITY_METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(doc_id, text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "A\t", "\n", " \r\n", "<😀>  "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80)))) for n in range(1000)
    ]
    boundary_text = f"v w x y z {generate_prose(1, 40)} v w x y z"
    rows += [
        *EDGE_CASE_ROWS,
        (1, boundary_text),
        (2, boundary_text.replace(". ", ".", 1)),
        (3, "again " * 50_000),
    ]
    metrics = quality_rules.compute_quality_metrics(make_documents_df(spark, rows))
    assert collect_multiset(metrics, *QUALITY_METRIC_COLUMNS) == Counter(
        compute_reference_metrics(*row) for row in rows
    )


def test_max_allowed_failures_matches_exact_binomial_tail(spark):
    def compute_exact_max_failures(n_trials):
        rate, tail, k = Fraction(1, 4), 0, -1
        while (
            tail := tail
            + math.comb(n_trials, k + 1)
            * rate ** (k + 1)
            * (1 - rate) ** (n_trials - k - 1)
        ) <= 0.01:
            k += 1
        return k

    trial_counts = [0, 1, 16, 17, 100, 3000]
    trials_df = create_small_df(spark, [(n,) for n in trial_counts], "n BIGINT")
    actual = trials_df.select(
        "n", quality_rules.max_allowed_failures(col("n"), 0.25, 0.01)
    )
    assert dict(actual.collect()) == {
        n: compute_exact_max_failures(n) for n in trial_counts
    }


def test_false_rejection_rate_is_bounded_per_stratum_when_classes_overlap(spark):
    # Symbol ratios are uniform up to 0.5 for good documents, and from 0.3 to 0.8 for twice as many bad ones.
    # A cutoff of 0.3 would minimize classification error.
    metrics = spark.range(180_000).selectExpr(
        "id AS doc_id",
        "CAST(id % 20 AS STRING) AS stratum",
        "pmod(xxhash64(id), 500) + if(id % 3 = 0, 1, 301) AS n_symbols",
        "1000 AS word_chars",
        *(
            f"0 AS {name}"
            for name in (
                "n_capitals",
                "n_lines",
                "n_dup_lines",
                "n_words",
                "n_repeat_words",
            )
        ),
        "false AS base_failed",
    )
    labels = metrics.selectExpr("doc_id", "CAST(doc_id % 3 = 0 AS INT) AS quality")
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics, labels, RiskLimit(false_rejection=0.2)
    ).collect()
    assert [row.rule for row in cutoffs] == ["symbols"] * 20
    assert all(0.02 < (500 - row.cutoff) / 500 <= 0.2 / 4 for row in cutoffs)
    # Without the multiple-testing correction (80 tests), 130 of the 3,000 good documents would be allowed to fail.
    assert {(row.n_good, row.tolerated) for row in cutoffs} == {(3000, 112)}


def test_rules_reject_only_in_strata_with_enough_labels(spark):
    rows = [
        (n, generate_prose(n, 12).replace(" ", " | " if n % 10 == 0 else " "))
        for n in range(700)
    ]
    docs = make_documents_df(spark, rows + EDGE_CASE_ROWS).withColumn(
        "lang", when(col("doc_id").between(0, 99), "rare")
    )
    labels = make_labels_df(
        spark,
        [*((n, int(n % 10 > 0)) for n in range(700)), (None, 1), (5, None), (6, 1)],
    )
    expected = Counter(
        (n, n < 100 or n % 10 > 0, ("symbols",) * (n >= 100 and n % 10 == 0))
        for n in range(700)
    )
    expected.update(
        (doc_id, not compute_reference_metrics(doc_id, text)[-1], ())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_multiset(
            quality_rules.apply_rules(docs, labels, "lang"),
            "doc_id",
            "kept",
            "failed_rules",
        )
        == expected
    )


def test_stored_cutoffs_apply_to_new_rows_and_ratio_at_cutoff_passes(spark):
    cutoffs = create_small_df(
        spark, [(None, "symbols", 100)], "stratum STRING, rule STRING, cutoff BIGINT"
    )
    new_docs = make_documents_df(
        spark, [(1, "a b c d e f g h i #"), (2, "a b c d e f g h # #")]
    )
    result = quality_rules.apply_cutoffs(
        quality_rules.compute_quality_metrics(new_docs), cutoffs
    )
    assert collect_multiset(result, "doc_id", "kept", "failed_rules") == Counter(
        [(1, True, ()), (2, False, ("symbols",))]
    )


def test_drop_rejected_filters_by_text_and_preserves_all_columns(spark):
    rows = [*EDGE_CASE_ROWS, (9007, "too short"), (None, "again " * 50)]
    passing_rows = [row for row in rows if not compute_reference_metrics(*row)[-1]]
    assert collect_multiset(
        quality_rules.drop_rejected(
            make_documents_df(spark, rows), make_labels_df(spark, [])
        )
    ) == collect_multiset(make_documents_df(spark, passing_rows))


def test_sample_metrics_match_reference(spark, sample):
    verdicts = queries.rule_verdicts(spark, sample)
    assert collect_multiset(verdicts, *QUALITY_METRIC_COLUMNS) == Counter(
        compute_reference_metrics(*row) for row in read_stored_rows(sample)
    )
    assert verdicts.filter("kept AND base_failed").isEmpty()
