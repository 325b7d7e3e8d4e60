"""Remove lines that already appear in an earlier document, such as menus, footers and licence notices.

Only line hashes are sorted. They are range-partitioned by hash, document and position to avoid skew when
a line appears in every document. The result is a small bitmap per document, which can be stored and applied
to the texts later.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from flagfall.llm import corpus
from flagfall.llm.batches import map_texts
from flagfall.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from flagfall.llm.expressions import let
from flagfall.llm.staging import stage
from flagfall.operators.joins import join_summary
from flagfall.sources.workspace import materialize

MIN_LINE_CHARS = 10

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Return the key, ``n_lines``, ``n_dropped`` and ``keep`` bitmap for each distinct document.

    ``keep`` is run-length encoded as the ``first`` line and ``count`` of each run of retained lines.
    Texts are split on line feeds, so a null or empty text is one empty line. Lines are compared after stripping
    ASCII whitespace and lowercasing A-Z. A line of at least ``min_chars`` code points is kept only in the first
    document that contains it, including any repeats within that document. Shorter lines are always kept.
    Duplicate rows count as one document, and null ids sort last.
    """
    schema = (
        f"{KEY_SCHEMA}, n_lines int, lines array<struct<hash: binary, position: int>>"
    )
    hashed = materialize(
        map_texts(
            corpus.select_keyed_bytes(docs),
            partial(_hash_lines, min_chars=min_chars),
            schema,
        )
    )
    duplicates = _find_duplicate_lines(hashed.select(*KEY_COLUMNS, inline("lines")))
    gaps = duplicates.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_set("position")).alias("gaps")
    )
    with_gaps = (
        hashed.select(*KEY_COLUMNS, "n_lines")
        .dropDuplicates(KEY_COLUMNS)
        .join(gaps, KEY_COLUMNS, "left")
    )
    dropped_positions = coalesce("gaps", array())
    keep = _runs_between(dropped_positions, col("n_lines"))
    return with_gaps.select(
        *KEY_COLUMNS,
        "n_lines",
        size(dropped_positions).alias("n_dropped"),
        keep.alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each text to its retained lines, returning the ``row`` struct, ``n_lines`` and ``n_dropped``.

    Rows with no dropped lines or no bitmap are unchanged, so null text stays null.
    """
    positions = flatten(
        transform(
            "keep", lambda run: sequence(run["first"], run["first"] + run["count"] - 1)
        )
    )
    retained_lines = let(
        split("row.text", "\n"), lambda lines: transform(positions, lambda i: lines[i])
    )
    text = when(col("n_dropped") > 0, array_join(retained_lines, "\n")).otherwise(
        col("row.text")
    )
    joined = join_summary(corpus.wrap_keyed_rows(docs), bitmaps, KEY_COLUMNS, "left")
    return joined.select(
        col("row").withField("text", text).alias("row"), "n_lines", "n_dropped"
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Deduplicate lines using `build_keep_bitmaps`, preserving all rows and columns.

    A text becomes empty if all its lines are dropped.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars)).select("row.*")


def _hash_lines(docs: pa.RecordBatch, min_chars: int) -> list:
    line_counts, hashes = [], []
    for text in docs["text"].to_pylist():
        lines = [line.strip() for line in text.lower().split(b"\n")]
        line_counts.append(len(lines))
        hashes.append(
            [
                (xxh3_128_digest(line), position)
                for position, line in enumerate(lines)
                if len(line) >= 4 * min_chars
                or len(line.translate(None, _CONTINUATION_BYTES)) >= min_chars
            ]
        )
    return [docs["id"], docs["version"], line_counts, hashes]


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the document key and position of each line whose hash appears in an earlier document."""
    sort_columns = ["hash", *KEY_COLUMNS, "position"]
    sorted_lines = (
        lines.select(*sort_columns)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    flagged = stage(
        sorted_lines.mapInArrow(
            _skip_first_occurrences, f"hash binary, {KEY_SCHEMA}, position int"
        )
    )
    boundary_rows = flagged.filter(col("hash").isNotNull())
    first_docs = boundary_rows.groupBy("hash").agg(
        F.min(struct(*KEY_COLUMNS)).alias("owner")
    )
    boundary_duplicates = (
        join_summary(boundary_rows, first_docs, ["hash"])
        .filter(struct(*KEY_COLUMNS) != col("owner"))
        .drop("owner")
    )
    return (
        flagged.filter(col("hash").isNull())
        .unionByName(boundary_duplicates)
        .drop("hash")
    )


def _skip_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan sorted lines and emit, with a null hash, those that duplicate an earlier document's line in the batch.

    A batch's first and last hash runs may extend into other batches or partitions. Rows from the first document
    of those runs are emitted with their hash intact, so the caller can find the earliest document globally.
    """
    for batch in filter(len, batches):
        is_new_hash, is_new_id, is_new_version = (
            np.append(True, pc.not_equal(batch[name][1:], batch[name][:-1]))
            for name in ("hash", *KEY_COLUMNS)
        )
        hash_run = np.cumsum(is_new_hash) - 1
        doc_run = np.cumsum(is_new_hash | is_new_id | is_new_version)
        is_first_doc = doc_run == doc_run[is_new_hash][hash_run]
        is_boundary = is_first_doc & ((hash_run == 0) | (hash_run == hash_run[-1]))
        yield batch.set_column(
            0, "hash", pc.if_else(is_boundary, batch["hash"], None)
        ).filter(is_boundary | ~is_first_doc)


def _runs_between(gaps: Column, length: Column) -> Column:
    """Return the contiguous runs of positions from 0 to ``length`` - 1, excluding the sorted ``gaps``."""
    runs = zip_with(
        array_prepend(gaps, -1),
        array_append(gaps, length),
        lambda prev_gap, next_gap: struct(
            (prev_gap + 1).alias("first"), (next_gap - prev_gap - 1).alias("count")
        ),
    )
    return F.filter(runs, lambda run: run["count"] > 0)
