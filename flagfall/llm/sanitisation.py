"""Redact personal identifiers, along with terms in the same document from which they could be inferred.

This follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
A document's protected entities are its identifiers and listed names. An entity c that appears in n(c) of N documents
has information content IC(c) = log(N / n(c)). For a term t that appears in n(t) documents, n(c, t) of them with c,
the disclosure is PMI(c; t) = log(N n(c, t) / (n(c) n(t))). The term is risky if its PMI is at least IC(c) / alpha.
In every document containing both, regardless of distance, each occurrence of a risky term is generalised to its stem
if the stem isn't risky, and is redacted otherwise.

All frequencies are computed over the whole corpus. Only texts that contain an identifier are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    log2,
)

from flagfall.llm import corpus
from flagfall.llm.batches import map_texts, iter_slice_bounds
from flagfall.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from flagfall.llm.personal_data import (
    WORD_PATTERN,
    ProtectedNames,
    Span,
    normalise_entity,
    find_identifiers,
)
from flagfall.llm.staging import stage
from flagfall.operators.joins import join_summary

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_TERM_COUNT_SLICE_BYTES = 16 << 20


@dataclass(frozen=True)
class DisclosureConfig:
    """Disclosure settings. At ``alpha`` 1 only terms that fully disclose an entity are risky; higher values redact more.

    A term that co-occurs with an entity in fewer than ``min_texts`` distinct texts is treated as coincidental.
    A stem is a term's first ``stem_chars`` characters followed by ``*``.
    ``names`` are protected in the same way as pattern-based identifiers.
    """

    alpha: float = 1.5
    min_texts: int = 2
    stem_chars: int = 3
    names: ProtectedNames = ProtectedNames()

    def stem(self, term: str) -> str | None:
        return f"{term[: self.stem_chars]}*" if len(term) > self.stem_chars else None

    def with_stems(self, terms: set[str]) -> list[str]:
        length = self.stem_chars
        return [
            *terms,
            *(
                f"{prefix}*"
                for prefix in {term[:length] for term in terms if len(term) > length}
            ),
        ]


def sanitise(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``spans`` of its identifiers and risky terms, and its sanitised ``text``.

    Each identifier is replaced by its kind, such as ``[EMAIL]``. Overlapping identifiers share one replacement.
    Texts without identifiers are unchanged, and null texts become empty. Duplicate rows each count towards the
    frequencies, but count as a single text towards ``min_texts``.
    """
    texts = corpus.select_keyed_texts(docs)
    has_identifier = _has_identifier(disclosure.names)
    sanitised = _sanitise_exposed_docs(
        texts, stage(texts.filter(has_identifier)), disclosure
    )
    unchanged = texts.filter(~has_identifier).withColumn(
        "spans", array().cast(_SPANS_SCHEMA)
    )
    return sanitised.unionByName(unchanged).select(corpus.doc_id(), "spans", "text")


def mask_personal_data(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Redact the text as in `sanitise`, preserving all rows and columns. Null texts stay null."""
    has_identifier = _has_identifier(disclosure.names)
    exposed_docs = stage(corpus.wrap_keyed_rows(docs.filter(has_identifier)))
    sanitised = _sanitise_exposed_docs(
        corpus.select_keyed_texts(docs),
        exposed_docs.select(*KEY_COLUMNS, "row.text"),
        disclosure,
    )
    joined = join_summary(
        exposed_docs,
        sanitised.select(*KEY_COLUMNS, "text").dropDuplicates(KEY_COLUMNS),
        KEY_COLUMNS,
    )
    return corpus.unwrap_with_text(joined, col("text")).union(
        docs.filter(~has_identifier)
    )


def _has_identifier(names: ProtectedNames) -> Column:
    @arrow_udf("boolean")
    def has_identifier(texts: pa.Array) -> pa.Array:
        return pa.array(
            [bool(find_identifiers(text.as_py(), names)) for text in texts], pa.bool_()
        )

    return has_identifier(corpus.text())


def _sanitise_exposed_docs(
    texts: DataFrame, exposed_docs: DataFrame, disclosure: DisclosureConfig
) -> DataFrame:
    """Return the key, ``spans`` and sanitised ``text`` of ``exposed_docs``, using frequencies from all ``texts``."""
    with_risks = join_summary(
        exposed_docs,
        _find_risks_by_document(texts, exposed_docs, disclosure),
        KEY_COLUMNS,
        "left",
    )
    return map_texts(
        with_risks,
        partial(_sanitise_batch, disclosure=disclosure),
        f"{KEY_SCHEMA}, spans {_SPANS_SCHEMA}, text string",
    )


def _find_risks_by_document(
    texts: DataFrame, exposed_docs: DataFrame, disclosure: DisclosureConfig
) -> DataFrame:
    """Return the key and ``risks`` of each document with terms or stems that are risky for one of its entities."""
    schema = f"{KEY_SCHEMA}, entities array<string>, terms array<string>"
    extracted = stage(
        map_texts(
            exposed_docs,
            partial(_extract_entities_and_terms, disclosure=disclosure),
            schema,
        )
    )
    n_texts = count_distinct("version").alias("n_texts")
    has_min_support = col("n_texts") >= disclosure.min_texts
    information_content = log2(lit(texts.count()) / col("n_entity"))

    def is_risky(joint_count_col: str) -> Column:
        pmi = information_content + log2(col(joint_count_col) / col("n_term"))
        return (pmi > 0) & (pmi >= information_content / disclosure.alpha)

    mentions = extracted.select(*KEY_COLUMNS, explode("entities").alias("entity"))
    entity_counts = mentions.groupBy("entity").agg(
        count("*").alias("n_entity"), n_texts
    )
    frequent_mentions = stage(
        join_summary(
            mentions.distinct(),
            entity_counts.filter(has_min_support).drop("n_texts"),
            ["entity"],
        )
    )

    partial_counts = map_texts(
        texts,
        partial(_count_terms, disclosure=disclosure),
        "term string, n long",
        _TERM_COUNT_SLICE_BYTES,
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n_term"))
    doc_terms = extracted.join(frequent_mentions, KEY_COLUMNS, "semi").select(
        *KEY_COLUMNS, explode("terms").alias("term")
    )
    # Before counting, prune pairs that wouldn't be risky even if the term appeared in all of the entity's documents.
    candidate_pairs = stage(
        join_summary(doc_terms, term_counts, ["term"])
        .join(frequent_mentions, KEY_COLUMNS)
        .filter(is_risky("n_entity"))
    )

    pair_counts = candidate_pairs.groupBy("entity", "term", "n_entity", "n_term").agg(
        count("*").alias("n_both"), n_texts
    )
    risky_pairs = pair_counts.filter(has_min_support & is_risky("n_both")).select(
        "entity", "term"
    )
    risky_doc_terms = join_summary(
        candidate_pairs, risky_pairs, ["entity", "term"], "semi"
    )
    return risky_doc_terms.groupBy(*KEY_COLUMNS).agg(collect_set("term").alias("risks"))


def _count_terms(docs: pa.RecordBatch, disclosure: DisclosureConfig) -> list:
    """Return the document frequency of each term and stem in the batch."""

    def extract_doc_terms(texts: pa.Array) -> pa.Array:
        term_sets = (
            set(map(str.lower, WORD_PATTERN.findall(text)))
            for text in texts.to_pylist()
        )
        return pa.array(
            [disclosure.with_stems(terms) for terms in term_sets], pa.list_(pa.string())
        ).flatten()

    texts = docs["text"]
    return pc.value_counts(
        pa.chunked_array(
            extract_doc_terms(texts[start:end])
            for start, end in iter_slice_bounds(texts)
        )
    ).flatten()


def _extract_terms(text: str, identifiers: Sequence[Span]) -> list[re.Match]:
    """Return the term matches in a text, excluding its identifiers."""
    return list(
        WORD_PATTERN.finditer(
            _apply_edits(text, ((span, None) for span in identifiers))
        )
    )


def _extract_entities_and_terms(
    docs: pa.RecordBatch, disclosure: DisclosureConfig
) -> list:
    """Return each document's key, distinct entities, and distinct terms and stems."""
    entities, terms = [], []
    for text in docs["text"].to_pylist():
        identifiers = find_identifiers(text, disclosure.names)
        entities.append(list({normalise_entity(text, span) for span in identifiers}))
        terms.append(
            disclosure.with_stems(
                {match[0].lower() for match in _extract_terms(text, identifiers)}
            )
        )
    return [docs["id"], docs["version"], entities, terms]


def _sanitise_batch(docs: pa.RecordBatch, disclosure: DisclosureConfig) -> list:
    spans, texts = [], []
    for text, risks in zip(docs["text"].to_pylist(), docs["risks"].to_pylist()):
        identifiers = find_identifiers(text, disclosure.names)
        edits = {span: f"[{span.kind.upper()}]" for span in identifiers}
        if risks:
            edits |= _build_term_edits(text, identifiers, set(risks), disclosure)
        sorted_edits = sorted(edits.items(), key=lambda edit: edit[0].start)
        spans.append([span for span, _ in sorted_edits])
        texts.append(_apply_edits(text, sorted_edits))
    return [docs["id"], docs["version"], spans, texts]


def _build_term_edits(
    text: str,
    identifiers: Sequence[Span],
    risks: set[str],
    disclosure: DisclosureConfig,
) -> dict[Span, str]:
    """Map each occurrence of a risky term to its stem, or to `REMOVED` if it has no safe stem."""
    edits = {}
    for match in _extract_terms(text, identifiers):
        if (term := match[0].lower()) in risks:
            stem = disclosure.stem(term)
            edits[Span(TERM_KIND, *match.span())] = (
                stem if stem and stem not in risks else REMOVED
            )
    return edits


def _apply_edits(text: str, edits: Iterable[tuple[Span, str | None]]) -> str:
    """Apply edits sorted by start offset. An overlapping edit extends the earlier one. None fills a span with spaces."""
    parts, cursor = [], 0
    for span, replacement in edits:
        parts.append(text[cursor : span.start])
        if replacement is None:
            parts.append(" " * (span.end - max(cursor, span.start)))
        elif span.start >= cursor:
            parts.append(replacement)
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
