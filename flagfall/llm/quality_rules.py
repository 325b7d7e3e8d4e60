"""Filter low-quality documents using heuristic rules with risk-controlled cutoffs and only built-in Spark functions.

This applies Angelopoulos et al., "Learn then Test" (2021). For each stratum, rule and cutoff on a fixed grid,
an exact binomial test on the labelled good documents checks whether the false rejection rate exceeds the rule's
risk budget. Rejections are monotonic in the cutoff, so fixed-sequence testing needs no correction, and a Bonferroni
correction covers the strata and rules. The guarantee holds for any choice among the cutoffs that pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    log,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from flagfall.llm import corpus
from flagfall.llm.corpus import KEY_COLUMNS
from flagfall.llm.expressions import (
    consecutive_elements,
    index_range,
    let,
    exclusive_running_sum,
)
from flagfall.sources.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Each rule caps a ratio between 0 and 1, given as (numerator, denominator) metrics.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Ratios and cutoffs are quantized to integer grid steps.
GRID_STEPS = 1000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class RiskLimit:
    """With the given ``confidence``, the rules reject at most ``false_rejection`` of the good documents in
    all strata simultaneously. This holds for documents that pass the fixed thresholds, provided the labelled
    ones are a random sample of their stratum."""

    false_rejection: float = 0.05
    confidence: float = 0.95


def compute_quality_metrics(docs: DataFrame, stratum: str | None = None) -> DataFrame:
    """Return each row's key, ``doc_id``, ``stratum`` as a string, the metrics below and ``base_failed``.

    ``n_words`` counts words split on ASCII whitespace and ``word_chars`` their code points, of which ``n_symbols``
    are in ``#*$%&|<>`` and ``n_capitals`` are uppercase. ``n_lines`` counts non-blank lines, of which ``n_dup_lines``
    duplicate an earlier line. ``n_repeat_words`` counts words in a 5-gram that occurs more than once in the text.
    Texts with too few words or too many repeated words fail the fixed thresholds, as do null texts (all metrics 0).
    """
    text = corpus.text()
    parsed = docs.select(
        *corpus.key(),
        "doc_id",
        (col(stratum) if stratum else lit(None)).cast("string").alias("stratum"),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_capitals": col("n_capitals"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }
    metric_columns = (count.cast("long").alias(name) for name, count in counts.items())
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return parsed.select(*KEY_COLUMNS, "doc_id", "stratum", *metric_columns).withColumn(
        "base_failed", base_failed
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return a ``cutoff`` in grid steps per ``stratum`` and ``rule``, where one meets the risk limit and reduces errors.

    Selects the passing cutoff with the fewest errors on the labels, at the midpoint between the adjacent
    labelled ratios. The supporting statistics are ``n_good``, ``tolerated``, ``good_rejected`` and
    ``bad_rejected``. No rule is fitted to the labels, so all of them serve as the holdout.
    """
    holdout = (
        metrics.filter("NOT base_failed")
        .distinct()
        .join(corpus.aggregate_labels(labels), "doc_id")
    )
    levels = holdout.select(
        "stratum", "good", explode(_rule_grid_levels()).alias("rule", "level")
    )
    label_counts = count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    histogram = materialize(
        levels.groupBy("stratum", "rule", "level").agg(*label_counts)
    )

    n_tests = max(1, histogram.select("stratum", "rule").distinct().count())
    max_failures = max_allowed_failures(
        col("n_good"),
        limit.false_rejection / len(RULES),
        (1 - limit.confidence) / n_tests,
    )
    level_window = Window.partitionBy("stratum", "rule").orderBy(desc("level"))
    cutoff_candidate = struct(
        (
            exclusive_running_sum("bad", level_window)
            - exclusive_running_sum("good", level_window)
        ).alias("gain"),
        floor((col("level") + lag("level").over(level_window)) / 2).alias("cutoff"),
        exclusive_running_sum("good", level_window).alias("good_rejected"),
        exclusive_running_sum("bad", level_window).alias("bad_rejected"),
    )
    best_candidate = array_max(
        F.filter(
            "options", lambda candidate: candidate.good_rejected <= col("tolerated")
        )
    )
    return (
        histogram.withColumn("option", cutoff_candidate)
        .groupBy("stratum", "rule")
        .agg(F.sum("good").alias("n_good"), collect_list("option").alias("options"))
        .withColumn("tolerated", explode(array(max_failures)))
        .select("stratum", "rule", "n_good", "tolerated", inline(array(best_candidate)))
        .filter("gain > 0")
        .drop("gain")
    )


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = None,
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Calibrate and apply the rules, returning the `compute_quality_metrics` columns, ``failed_rules`` and ``kept``.

    Null is treated as a separate stratum. If a stratum has too few labels for the guarantee, only the fixed
    thresholds apply. A ratio equal to its cutoff passes. Calibration counts duplicate rows once, ignores null
    labels and resolves conflicting labels to bad.
    """
    metrics = materialize(compute_quality_metrics(docs, stratum))
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, limit))


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = None,
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Keep the rows that pass `apply_rules`, with all their columns. Null and empty texts are dropped.

    Rows with the same id and text are all kept if any of them passes in its stratum, and all dropped otherwise.
    """
    accepted = apply_rules(docs, labels, stratum, limit).filter("kept")
    return (
        corpus.wrap_keyed_rows(docs)
        .join(
            materialize(accepted.select(*KEY_COLUMNS).distinct()), KEY_COLUMNS, "semi"
        )
        .select("row.*")
    )


def apply_cutoffs(metrics: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to the metrics. A saved `calibrate_cutoffs` result can be reused on new rows."""
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff"))).alias(
        "cutoffs"
    )
    cutoffs = materialize(
        calibration.groupBy(col("stratum").alias("of")).agg(cutoff_map)
    )
    failed_rules = map_keys(
        map_filter(
            _rule_grid_levels(),
            lambda rule, level: level > try_element_at("cutoffs", rule),
        )
    )
    evaluated = metrics.join(cutoffs, expr("stratum <=> of"), "left").withColumn(
        "failed_rules", failed_rules
    )
    return evaluated.drop("of", "cutoffs").withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )


def max_allowed_failures(trials: Column, rate: float, significance: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= significance, or -1 if there is none.

    With k failures or fewer, the exact upper confidence bound of the true rate is at most ``rate``.
    The probability mass is computed in log space to avoid underflow when there are many trials.
    """

    def accumulate_cdf(state: Column, k: Column) -> Column:
        cdf = state.so_far + exp(state.log_mass)
        log_mass = (
            state.log_mass + log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        )
        max_failures = when(cdf <= significance, k).otherwise(state.most)
        return struct(
            log_mass.alias("log_mass"), cdf.alias("so_far"), max_failures.alias("most")
        )

    log_mass_at_zero = (trials * math.log1p(-rate)).alias("log_mass")
    initial_state = struct(
        log_mass_at_zero, lit(0.0).alias("so_far"), lit(-1).cast("long").alias("most")
    )
    return aggregate(
        sequence(lit(0), floor(trials * rate)), initial_state, accumulate_cdf
    ).most


def _rule_grid_levels() -> Column:
    """Return a map from each rule to the row's ratio in grid steps, rounded up."""
    levels = [
        ceil(GRID_STEPS * col(numerator) / greatest(denominator, lit(1)))
        for numerator, denominator in RULES.values()
    ]
    return map_from_arrays(lit(list(RULES)), array(*levels))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Most texts have none and skip the sort."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, i - 1).words) | (
                ngram.words == get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_repeated).otherwise(
            0
        )

    starts = index_range(size(words) - WINDOW_WORDS + 1)
    return let(
        transform(
            starts,
            lambda i: concat_ws(" ", *consecutive_elements(words, i, WINDOW_WORDS)),
        ),
        count_from_ngrams,
    )
