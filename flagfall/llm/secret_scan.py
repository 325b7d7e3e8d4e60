"""Detect passwords, keys and tokens in texts using only built-in Spark functions.

Secrets with a known format are matched by regex. Others are detected by entropy: each long run from one
character class is a candidate, and is reported if any sliding window over it has a high Shannon entropy for that
class and it doesn't match the allow-list. A run shorter than the window is scored as a whole.
The scan shuffles only match positions, never the secrets themselves.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    instr,
    least,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from flagfall.llm import corpus
from flagfall.llm.corpus import KEY_COLUMNS
from flagfall.llm.expressions import index_range, let, sort_spans
from flagfall.operators.joins import join_summary

# Known secret formats: a value assigned to a credential keyword, a cloud access key id, and a long hexadecimal key.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
MASK = "[SECRET]"

# Common false positives of the entropy check. Each pattern must match the entire candidate.
ALLOW_LIST = (
    r"[0-9]+",  # a number
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # a UUID
    r"(?:[A-Z]?[a-z]{2,}+|[/_-])++|[a-z/_-]+|[A-Z/_-]+",  # words, identifiers and paths
    r"(?i).*(example|placeholder|changeme|xxxxxx).*",  # a placeholder
    r"(?i).*(abcdefghij|0123456789).*",  # sequential letters or digits
)


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule whose candidates are runs of at least ``shortest`` characters from an ASCII ``alphabet``.

    A candidate is a secret if any ``window`` reaches ``min_bits`` per character. For shorter runs, see `threshold`.
    """

    kind: str
    alphabet: str
    min_bits: float
    window: int = 24
    shortest: int = 16

    @property
    def pattern(self) -> str:
        """The candidate regex. It uses character ranges, which Java matches faster than a list of characters."""
        codes = set(map(ord, self.alphabet))
        range_starts, range_ends = (
            sorted(code for code in codes if code + step not in codes)
            for step in (-1, 1)
        )
        ranges = "".join(
            rf"\x{first:02x}-\x{last:02x}"
            for first, last in zip(range_starts, range_ends)
        )
        return f"[{ranges}]{{{min(self.shortest, self.window)},}}"

    def threshold(self, length: Column) -> Column:
        """Return ``min_bits`` minus the expected entropy difference between a full window and a run of this length."""
        means = [self._mean_entropy(size) for size in range(1, self.window + 1)]
        thresholds = lit([self.min_bits - (means[-1] - mean) for mean in means])
        return element_at(thresholds, least(length, lit(self.window)))

    def _mean_entropy(self, length: int) -> float:
        """Return the expected entropy of a random run, in which each character's count is binomially distributed."""
        char_prob = 1 / len(self.alphabet)
        count_probs = {
            n: math.comb(length, n) * char_prob**n * (1 - char_prob) ** (length - n)
            for n in range(1, length + 1)
        }
        return (
            sum(
                prob * n / length * math.log2(length / n)
                for n, prob in count_probs.items()
            )
            / char_prob
        )


# For each class, about 99% of random windows or shorter runs reach their threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 3.5),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        3.85,
        shortest=20,
    ),
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, each with a ``kind``, a ``start`` and an exclusive ``end``.

    Offsets are in code points. Spans are sorted by start and then kind, known formats first, and spans of
    different kinds may overlap. The allow-list doesn't apply to known formats. Null or empty texts have no spans,
    and duplicate rows get identical spans.
    """
    spans = sort_spans(
        coalesce("spans", array()),
        [*SECRET_PATTERNS, *(char_class.kind for char_class in classes)],
    )
    joined = join_summary(
        docs.select(*corpus.key()),
        _find_spans_by_document(docs, classes, allow_list),
        KEY_COLUMNS,
        "left",
    )
    return joined.select(corpus.doc_id(), spans.alias("spans"))


def mask_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with `MASK`, preserving all rows and columns.

    Overlapping or adjacent spans share one mask. Texts without secrets are unchanged, so null texts stay null.
    """
    joined = join_summary(
        corpus.wrap_keyed_rows(docs),
        _find_spans_by_document(docs, classes, allow_list),
        KEY_COLUMNS,
        "left",
    )
    text, spans = col("row.text"), col("spans")
    masked = when(
        spans.isNotNull(), array_join(_split_around_spans(text, spans), MASK)
    ).otherwise(text)
    return corpus.unwrap_with_text(joined, masked)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text before, between and after the spans. Calling substring per part would take quadratic time."""
    gaps = zip_with(
        array_prepend(sort_array(spans["end"]), 0),
        array_append(sort_array(spans["start"]), F.length(text)),
        lambda start, end: struct(
            start.cast("int").alias("first"), (end - start).cast("int").alias("count")
        ),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap["count"] > 0) | (i == 0) | (i == F.size(spans))
    )

    def extract_gap(chars: Column, gap: Column) -> Column:
        return array_join(
            transform(index_range(gap["count"]), lambda i: chars[gap["first"] + i]), ""
        )

    return let(
        split(text, ""),
        lambda chars: transform(valid_gaps, lambda gap: extract_gap(chars, gap)),
    )


def _find_spans_by_document(
    docs: DataFrame, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> DataFrame:
    """Return the key and unordered ``spans`` of each distinct document that contains a secret."""
    allow_pattern = "|".join(rf"\A(?:{pattern})\z" for pattern in allow_list) or "(?!)"

    def build_format_check(kind: str) -> Callable[[Column], Column]:
        if kind == "assign":
            return (
                lambda match: F.length(regexp_extract(match, SECRET_PATTERNS[kind], 2))
                >= MIN_ASSIGNED_CHARS
            )
        return lambda match: lit(True)

    def build_entropy_check(char_class: CharacterClass) -> Callable[[Column], Column]:
        return lambda match: (
            ~match.rlike(allow_pattern)
            & (peak_entropy(match, char_class) >= char_class.threshold(F.length(match)))
        )

    rules = [
        (kind, pattern, build_format_check(kind))
        for kind, pattern in SECRET_PATTERNS.items()
    ]
    rules += [
        (char_class.kind, char_class.pattern, build_entropy_check(char_class))
        for char_class in classes
    ]
    matches = corpus.select_keyed_texts(docs).select(
        *KEY_COLUMNS, inline(concat(*(_find_matches(*rule) for rule in rules)))
    )

    end = F.sum("advance").over(
        Window.partitionBy(*KEY_COLUMNS, "kind").orderBy("number")
    )
    secrets = matches.distinct().withColumn("end", end).filter("is_secret")
    span = struct("kind", (col("end") - col("length")).alias("start"), "end")
    return secrets.groupBy(*KEY_COLUMNS).agg(collect_list(span).alias("spans"))


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a run from ``char_class``.

    A window of w characters with counts c has entropy log2(w) - sum(c log2 c) / w. Each step changes only
    the counts of the outgoing and incoming characters, so only two terms of that sum need updating.
    A run shorter than the class's window is treated as a single window.
    """
    window = char_class.window
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    # Change in the sum when a count is incremented by one.
    deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def update_count(state: Column, symbol: Column, change: int) -> Column:
        counts = transform(
            state.counts,
            lambda count, i: when(i == symbol, count + change).otherwise(count),
        )
        total = state.total + change * deltas[state.counts[symbol] + min(change, 0)]
        return struct(
            counts.alias("counts"), total.alias("total"), state.lowest.alias("lowest")
        )

    def find_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            with_min = state.withField("lowest", least(state.lowest, state.total))
            after_eviction = when(i < window, state).otherwise(
                update_count(with_min, symbols[i - window], -1)
            )
            return let(
                after_eviction,
                lambda current_state: update_count(current_state, symbols[i], 1),
            )

        counts = array_repeat(lit(0), len(char_class.alphabet))
        initial_state = struct(
            counts.alias("counts"),
            lit(0.0).alias("total"),
            lit(math.inf).alias("lowest"),
        )
        return aggregate(
            index_range(F.size(symbols)),
            initial_state,
            slide_window,
            lambda state: least(state.lowest, state.total),
        )

    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(char_class.alphabet), char) - 1
    )
    width = least(F.length(candidate), lit(window))
    return log2(width) - let(symbols, find_min_sum) / width


def _find_matches(
    kind: str, pattern: str, is_secret: Callable[[Column], Column]
) -> Column:
    """Return the pattern's matches in ``text``, each with its end offset relative to the end of the previous match."""

    def build_match_structs(matches: Column) -> Column:
        def build_struct(gap: Column, index: Column) -> Column:
            match = matches[index]
            return struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                F.length(match).alias("length"),
                (F.length(gap) + F.length(match)).alias("advance"),
                is_secret(match).alias("is_secret"),
            )

        gaps = when(
            F.size(matches) > 0, F.slice(split("text", pattern), 1, F.size(matches))
        )
        return transform(coalesce(gaps, array()), build_struct)

    return let(regexp_extract_all("text", lit(pattern), 0), build_match_structs)
