"""Find documents that contain benchmark items, using only built-in Spark functions.

Jaccard similarity misses a short item in a long document, so the search uses *containment*: the fraction
of an item's shingles present in the document. As in Zhu et al., "LSH Ensemble" (2016), the indexed sets are
partitioned by size, and each partition's search parameters derive from the threshold and its upper size bound.

An item's sketch is its k lowest shingle hashes, a bottom-k MinHash. A document's sketch is its hashes up to
the maximum sketch hash of any partition whose items it is large enough to contain. In each partition, k exceeds
the number of shingles allowed to be missing, so the search has no false negatives. Candidates are then
verified against their full shingle sets.

This guarantee holds for any k of an item's shingles, so template shingles, which many items share, rank last.
Otherwise a document containing only the template would be a candidate for every one of those items.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flagfall.llm import corpus
from flagfall.llm.corpus import KEY_COLUMNS
from flagfall.llm.expressions import consecutive_elements, index_range, let
from flagfall.operators.joins import join_summary
from flagfall.sources.workspace import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContainmentConfig:
    """Parameters for the containment search.

    A document contains an item if it has at least ``percent`` percent of the item's distinct ``width``-word
    shingles. Words are case-insensitive runs of letters and digits.

    The other settings only affect performance. A sketch holds ``spare_hashes`` more values than may be
    missing, so a single common phrase doesn't produce a candidate. A shingle shared by at least
    ``template_items`` items is a template shingle. An index of up to ``max_broadcast_shingles`` is broadcast,
    and a larger one uses a shuffle join.
    """

    width: int = 5
    percent: int = 75
    spare_hashes: int = 3
    template_items: int = 8
    max_broadcast_shingles: int = 2_000_000


def find_leaks(
    docs: DataFrame, items: DataFrame, search: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return the document key, ``item_id`` and exact ``containment`` for each distinct document-item match.

    ``items`` has an ``item_id``, which may be null or duplicated, and a ``text``. A text without words matches
    nothing. An item shorter than a shingle only matches a document consisting of exactly the same words.
    """
    index = materialize(build_index(items, search))
    partition_stats = index.groupBy("size_class").agg(
        F.min("needed").alias("needed"),
        F.max(array_max("sketch")).alias("ceiling"),
        F.sum("size").alias("shingles"),
    )
    # Safe to collect: there is only one row per power of two.
    bounds = partition_stats.collect()
    should_broadcast = (
        sum(partition.shingles for partition in bounds) <= search.max_broadcast_shingles
    )

    def build_postings(hashes_column: str, *columns: str) -> DataFrame:
        postings = index.select(explode(hashes_column).alias("hash"), "item", *columns)
        return broadcast(postings) if should_broadcast else postings

    texts = corpus.select_keyed_texts(docs)
    shingles = _shingle_hashes(col("text"), search.width)
    sketches = texts.select(
        *KEY_COLUMNS,
        explode(let(shingles, lambda hashes: _document_sketch(hashes, bounds))).alias(
            "hash"
        ),
    )
    hits = (
        sketches.join(build_postings("sketch", "min_hits"), "hash")
        .groupBy(*KEY_COLUMNS, "item", "min_hits")
        .count()
    )
    candidates = materialize(
        hits.filter("count >= min_hits").select(*KEY_COLUMNS, "item")
    )

    doc_shingles = (
        texts.join(candidates, KEY_COLUMNS, "semi")
        .dropDuplicates(KEY_COLUMNS)
        .select(*KEY_COLUMNS, explode(shingles).alias("hash"))
    )
    matched = doc_shingles.join(build_postings("shingles"), "hash", "semi")
    pair_columns = [*KEY_COLUMNS, "item", "item_id", "size", "needed"]
    item_shingles = candidates.join(index, "item").select(
        *pair_columns, explode("shingles").alias("hash")
    )
    verified = (
        item_shingles.join(matched, [*KEY_COLUMNS, "hash"], "semi")
        .groupBy(*pair_columns)
        .count()
        .filter("count >= needed")
    )
    return materialize(
        verified.select(
            *KEY_COLUMNS, "item_id", (col("count") / col("size")).alias("containment")
        )
    )


def build_contamination_report(
    docs: DataFrame, items: DataFrame, search: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matching ``item_ids`` and maximum ``containment``."""
    leaks_by_doc = find_leaks(docs, items, search).groupBy(*KEY_COLUMNS)
    leaks = leaks_by_doc.agg(
        sort_array(collect_set("item_id")).alias("ids"),
        F.max("containment").alias("most"),
    )
    joined = join_summary(docs.select(*corpus.key()), leaks, KEY_COLUMNS, "left")
    return joined.select(
        corpus.doc_id(),
        col("most").isNotNull().alias("contaminated"),
        coalesce("most", lit(0.0)).alias("containment"),
        coalesce("ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. Duplicates are kept or dropped together."""
    return (
        corpus.wrap_keyed_rows(docs)
        .join(find_leaks(docs, items, search), KEY_COLUMNS, "anti")
        .select("row.*")
    )


def _shingle_hashes(text: Column, width: int) -> Column:
    """Return the distinct hashes of ``width``-word shingles. If there are fewer words, hash them as one shingle."""

    def hash_shingles(words: Column) -> Column:
        count = greatest(F.size(words) - width + 1, least(F.size(words), lit(1)))
        return transform(
            index_range(count),
            lambda start: xxhash64(*consecutive_elements(words, start, width)),
        )

    return array_distinct(
        let(regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), hash_shingles)
    )


def _build_ranked_shingle_sets(
    items: DataFrame, search: ContainmentConfig
) -> DataFrame:
    """Return each distinct ``item`` that has words, with its ``shingles`` sorted by hash and template shingles last."""
    shingle_sets = items.select(
        "item_id",
        sort_array(_shingle_hashes(corpus.text(), search.width)).alias("shingles"),
    ).distinct()
    numbered = shingle_sets.withColumn("item", monotonically_increasing_id())
    postings = materialize(
        numbered.select("item", "item_id", explode("shingles").alias("hash"))
    )
    templates = (
        postings.groupBy("hash").count().filter(col("count") >= search.template_items)
    )
    ranked = sort_array(collect_list(struct(coalesce("count", lit(0)), "hash")))["hash"]
    return (
        join_summary(postings, templates, ["hash"], "left")
        .groupBy("item", "item_id")
        .agg(ranked.alias("shingles"))
    )


def build_index(items: DataFrame, search: ContainmentConfig) -> DataFrame:
    """Return each distinct item's shingles and sketch, with the minimum matches in each required for containment."""

    def max_missing(size: Column) -> Column:
        return floor(size.cast("long") * (100 - search.percent) / 100).cast("int")

    size = col("size")
    return (
        _build_ranked_shingle_sets(items, search)
        .withColumn("size", F.size("shingles"))
        .withColumn("size_class", ceil(log2(size)))
        .withColumn(
            "sketch",
            F.slice(
                "shingles",
                1,
                max_missing(F.pow(2.0, "size_class")) + search.spare_hashes,
            ),
        )
        .withColumns(
            {
                "needed": size - max_missing(size),
                "min_hits": F.size("sketch") - max_missing(size),
            }
        )
    )


def _document_sketch(shingles: Column, partitions: list[Row]) -> Column:
    """Return the hashes that could be in the sketch of an item small enough for the document to contain."""
    max_hash = lit(None).cast("long")
    for partition in partitions:
        max_hash = greatest(
            max_hash, when(F.size(shingles) >= partition.needed, partition.ceiling)
        )
    return let(
        max_hash,
        lambda upper_bound: F.filter(shingles, lambda value: value <= upper_bound),
    )
