"""Exact substring deduplication, as in Lee et al., "Deduplicating Training Data ..." (2022).

A suffix array of the whole corpus wouldn't fit on one machine, and isn't needed: only suffixes that start with
the same *window* must be compared. Suffixes are therefore sorted in independent ranges of bounded size.

1. Split texts into overlapping segments, such that identical windows fall in segments with the same anchor.
   A segment with a unique anchor cannot contain a repeat, which filters out most of the text.
2. Mark identical segments as fully repeated, and keep one representative regardless of the number of copies.
3. Assign the distinct segments of an anchor to one range. Tasks build the Burrows-Wheeler transforms of each
   range's shards. Another task merges them, computes the common prefixes and reports the repeated windows.
4. For a skewed anchor with too many distinct segments for one task, e.g. at the edge of a passage found in a
   third of all documents, explode the segments into individual windows and count them. This is equally exact.

Segments or windows with the same anchor are considered equal if their 64-bit digests match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from flagfall.llm import bwt, corpus, minimizers
from flagfall.llm.batches import map_groups, map_texts
from flagfall.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from flagfall.llm.expressions import index_range, let
from flagfall.llm.staging import stage
from flagfall.operators.joins import join_summary
from flagfall.sources.workspace import materialize

_CONTENT_KEY = ["anchor", "digest"]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Deduplication settings. A byte is removed if it lies in a ``window``-byte substring that occurs more than once.

    The other settings limit the work per task and don't affect the result: a range holds about ``range_bytes``
    in up to ``shards`` transforms, and accepts anchors with up to ``max_variants`` distinct segments.
    """

    window: int = 200
    range_bytes: int = 1 << 19
    shards: int = 4
    max_variants: int = 4096


def remove_repeated_substrings(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 length ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    All occurrences of a repeat are removed, including overlapping ones and those within one document. Duplicate
    rows count as repeats. Null texts are treated as empty, and texts shorter than the window are unchanged.
    Spans are byte offsets, so they may split a multi-byte character.
    """
    texts = corpus.select_keyed_bytes(docs)
    schema = (
        "id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    )
    result = map_texts(
        join_summary(texts, _find_repeated_spans(texts, repeats), KEY_COLUMNS, "left"),
        _remove,
        schema,
    )
    return result.select(corpus.doc_id(), "n_bytes", "spans", "kept")


def drop_repeated_passages(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Deduplicate the text as in `remove_repeated_substrings`, preserving all rows and columns.

    A character split by a span is dropped entirely. Texts without repeats are unchanged, so null texts stay null.
    Fully repeated texts become empty.
    """
    joined = join_summary(
        corpus.wrap_keyed_rows(docs),
        _find_repeated_spans(corpus.select_keyed_bytes(docs), repeats),
        KEY_COLUMNS,
        "left",
    )
    affected_text = when(col("spans").isNotNull(), col("row.text").cast("binary"))
    deduped_text = arrow_udf(_remove_spans, "string")(affected_text, "spans")
    return corpus.unwrap_with_text(joined, coalesce(deduped_text, "row.text"))


def _find_repeated_spans(texts: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Return the key of each distinct document with repeats, and unordered, possibly overlapping ``spans`` covering them."""
    schema = f"{KEY_SCHEMA}, start int, length int, anchor long, digest long"
    segments = materialize(
        map_texts(texts, partial(_split_into_segments, window=repeats.window), schema)
    )
    repeated_anchors = stage(
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = stage(segments.join(repeated_anchors, "anchor", "semi"))

    first_occurrence = F.min(struct(*KEY_COLUMNS, "start", "length")).alias("place")
    variants = materialize(
        candidates.groupBy(*_CONTENT_KEY).agg(
            count("*").alias("copies"), first_occurrence
        )
    )
    full_repeats = variants.filter("copies > 1").selectExpr(
        *_CONTENT_KEY, "0 AS first", "place.length AS end"
    )

    variant_bytes = _with_segment_bytes(variants, texts)
    fits_in_task = col("variants") <= repeats.max_variants
    partial_repeats = _find_repeats_by_bwt_merge(
        variant_bytes.filter(fits_in_task), repeats
    ).unionByName(
        _find_repeats_by_window_count(
            variant_bytes.filter(~fits_in_task), repeats.window
        )
    )
    occurrences = candidates.join(
        stage(full_repeats.unionByName(partial_repeats)), _CONTENT_KEY
    )
    # Spans starting in the same window-sized bucket overlap. Merging them first keeps the list short for periodic text.
    buckets = occurrences.groupBy(
        *KEY_COLUMNS, expr(f"(start + first) DIV {repeats.window}")
    )
    spans = buckets.agg(
        expr("struct(min(start + first) AS start, max(start + end) AS end) AS span")
    )
    return spans.groupBy(*KEY_COLUMNS).agg(collect_list("span").alias("spans"))


def _split_into_segments(docs: pa.RecordBatch, window: int) -> list:
    chunks = [(np.empty(0, np.int64),) * 5]
    for row_index, text in enumerate(docs["text"].to_pylist()):
        for starts, n_windows, anchors in minimizers.iter_segments(text, window):
            lengths = n_windows + (window - 1)
            segments = (
                text[start : start + length]
                for start, length in zip(starts.tolist(), lengths.tolist())
            )
            digests = np.fromiter(map(xxh3_64_intdigest, segments), np.uint64).view(
                np.int64
            )
            chunks.append(
                (np.full(len(starts), row_index), starts, lengths, anchors, digests)
            )
    row_indices, *columns = map(np.concatenate, zip(*chunks))
    return [docs["id"].take(row_indices), docs["version"].take(row_indices), *columns]


def _with_segment_bytes(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """For anchors with multiple distinct segments, return each segment's ``bytes`` and the anchor's ``variants`` count."""
    multi_variant_anchors = (
        variants.groupBy("anchor")
        .agg(count("*").alias("variants"))
        .filter("variants > 1")
    )
    segment_ref = struct(
        *_CONTENT_KEY, "copies", "variants", "place.start", "place.length"
    )
    variants_by_doc = join_summary(variants, multi_variant_anchors, ["anchor"]).groupBy(
        "place.id", "place.version"
    )

    def extract_segments(text: Column) -> Column:
        return transform(
            "wanted",
            lambda ref: ref.withField(
                "bytes", substring(text, ref.start + 1, ref.length)
            ),
        )

    source_docs = join_summary(
        texts,
        variants_by_doc.agg(collect_list(segment_ref).alias("wanted")),
        KEY_COLUMNS,
    )
    return stage(
        source_docs.select(inline(let(col("text"), extract_segments)))
        .drop("start", "length")
        .distinct()
    )


def _find_repeats_by_bwt_merge(
    segments: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    """Return the ``first`` and ``end`` byte offsets of the repeated windows in each non-duplicate segment that has any.

    All windows of a segment overlap at its anchor, so any subset of them forms one contiguous span.
    """
    n_ranges = (
        segments.agg(F.sum(F.length("bytes"))).first()[0] or 0
    ) // repeats.range_bytes + 1
    shards = segments.withColumns(
        {
            "range": pmod(xxhash64("anchor"), lit(n_ranges)),
            "shard": pmod("digest", lit(repeats.shards)),
        }
    )
    schema = "range long, symbols binary, strings array<struct<anchor: long, digest: long, copies: long, start: long>>"
    transforms = map_groups(shards.groupBy("range", "shard"), _transform_shard, schema)
    merge = partial(_merge_shards, window=repeats.window)
    return map_groups(
        transforms.groupBy("range"),
        merge,
        "anchor long, digest long, first int, end int",
    )


def _transform_shard(shard: pa.Table) -> list:
    symbols, starts = bwt.transform(shard["bytes"].to_pylist())
    strings = (
        shard.select([*_CONTENT_KEY, "copies"])
        .append_column("start", pa.array(starts))
        .to_struct_array()
    )
    strings_column = pa.ListArray.from_arrays([0, len(shard)], strings.combine_chunks())
    return [shard["range"][:1], [symbols.tobytes()], strings_column]


def _merge_shards(shards: pa.Table, window: int) -> list:
    transforms = [
        bwt.BurrowsWheelerTransform(
            np.frombuffer(symbols.as_py(), np.uint8),
            strings.values.field("start").to_numpy(),
        )
        for symbols, strings in zip(shards["symbols"], shards["strings"])
    ]
    strings = shards["strings"].combine_chunks().flatten()
    repeat_mask = bwt.find_repeated_windows(
        bwt.merge_transforms(transforms, window), window, reach=window
    )
    is_match = repeat_mask.any(axis=1) & (strings.field("copies").to_numpy() == 1)
    first = repeat_mask[is_match].argmax(axis=1)
    last = window - 1 - repeat_mask[is_match, ::-1].argmax(axis=1)
    return [
        strings.field("anchor").filter(is_match),
        strings.field("digest").filter(is_match),
        first,
        last + window,
    ]


def _find_repeats_by_window_count(segments: DataFrame, window: int) -> DataFrame:
    """Count window hashes to get the same result as `_find_repeats_by_bwt_merge`, with no limit on segments per anchor."""
    starts = index_range(F.length("bytes") - window + 1)
    digests = transform(
        starts, lambda start: xxhash64(substring("bytes", start + 1, window))
    )
    windows = segments.select(
        *_CONTENT_KEY, "copies", posexplode(digests).alias("start", "window")
    )
    repeated_digests = windows.groupBy("anchor", "window").count().filter("count > 1")
    repeated_windows = join_summary(
        windows.filter("copies = 1"), repeated_digests, ["anchor", "window"], "semi"
    )
    return repeated_windows.groupBy(*_CONTENT_KEY).agg(
        F.min("start").alias("first"), (F.max("start") + window).alias("end")
    )


def _remove(docs: pa.RecordBatch) -> list:
    texts = docs["text"].to_pylist()
    removed_spans = list(map(_merge_spans, docs["spans"]))
    deduped_texts = [
        b"".join(_split_around_spans(text, spans))
        for text, spans in zip(texts, removed_spans)
    ]
    return [docs["id"], list(map(len, texts)), removed_spans, deduped_texts]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def decode_remainder(text: bytes, doc_spans: pa.ListScalar) -> str:
        return "".join(
            part.decode(errors="ignore")
            for part in _split_around_spans(text, _merge_spans(doc_spans))
        )

    return pa.array(
        (
            decode_remainder(text.as_py(), doc_spans) if doc_spans.is_valid else None
            for text, doc_spans in zip(texts, spans)
        ),
        pa.string(),
    )


def _merge_spans(spans: pa.ListScalar) -> list[tuple[int, int]]:
    if not spans.is_valid:
        return []
    starts, ends = (
        np.sort(spans.values.field(name).to_numpy()) for name in ("start", "end")
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(
        zip(
            [int(starts[0]), *starts[gaps + 1].tolist()],
            [*ends[gaps].tolist(), int(ends[-1])],
        )
    )


def _split_around_spans(
    text: bytes, merged_spans: Sequence[tuple[int, int]]
) -> Iterator[bytes]:
    return (
        text[start:end]
        for (_, start), (end, _) in pairwise(
            [(0, 0), *merged_spans, (len(text), len(text))]
        )
    )
