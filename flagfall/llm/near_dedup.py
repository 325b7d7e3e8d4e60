"""Remove near-duplicate documents by grouping on word-shingle similarity and keeping one document per group.

1. Compute a SuperMinHash signature per text and split it into LSH bands. Identical shingle sets become one *node*.
2. Nodes with a matching band share a *bucket* and become candidates. Sort them by their largest bucket and
   partition them into size-bounded *blocks*, so most groups fit in one block and very large ones span many.
3. Verify each block's candidates on their full shingle sets and union the matches. Each bucket's *pivot* node is
   replicated to all blocks of that bucket, which connects a group of any size at linear cost.
4. In buckets that still span several blocks and groups, prune nodes with too many unshared shingles to match
   any other node. This eliminates buckets caused only by boilerplate.
5. Replicate the remaining nodes outside a bucket's largest group to its other blocks. Every candidate pair has
   then been compared, ruled out exactly or connected transitively. Pairs are never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from flagfall.llm import corpus
from flagfall.llm.batches import map_groups, map_texts
from flagfall.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from flagfall.llm.linking import MULTIPLE_OWNERS, find_unique_owners, union_similar_sets
from flagfall.llm.staging import assign_weighted_blocks, stage
from flagfall.llm.superminhash import (
    compute_band_hashes,
    hash_shingles,
    compute_signatures,
)
from flagfall.operators.components import connected_components
from flagfall.operators.joins import join_summary
from flagfall.sources.workspace import materialize

# Per-node overhead added to the shingle count, so that blocks of very short texts also have a bounded row count.
_NODE_WEIGHT = 200


@dataclass(frozen=True)
class NearDedupConfig:
    """Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    With 32 bands of 4 values, the LSH false-negative rate is 5e-6 for a pair at exactly 75% similarity and
    5e-8 at 80%. ``block_shingles`` bounds per-task memory and doesn't affect the result.
    """

    width: int = 5
    percent: int = 75
    bands: int = 32
    band_size: int = 4
    seed: int = 0
    block_shingles: int = 500_000


def find_near_duplicate_groups(
    docs: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    A text shorter than the shingle width yields one shingle of all its words. Null or blank texts have no
    shingles and never match. ``component_id`` is null only if every id in the group is null.
    """
    grouped = _with_canonical_keys(docs, matching)
    return grouped.select(
        corpus.doc_id(), "n_shingles", corpus.doc_id("keeper.id", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each group, with all its columns. Blank texts are kept ungrouped.

    Rows with the same id and text are deduplicated, using a hash of the other columns as the tiebreaker.
    """
    duplicate_keys = (
        _with_canonical_keys(docs, matching)
        .filter(struct(*KEY_COLUMNS) != col("keeper"))
        .select(*KEY_COLUMNS)
    )
    dedup_window = Window.partitionBy(*KEY_COLUMNS).orderBy(
        xxhash64(col("row").withField("text", lit("")).cast("string"))
    )
    deduplicated = (
        corpus.wrap_keyed_rows(docs)
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return deduplicated.join(materialize(duplicate_keys), KEY_COLUMNS, "anti").select(
        "row.*"
    )


def _with_canonical_keys(docs: DataFrame, matching: NearDedupConfig) -> DataFrame:
    """Return each row's key, ``n_shingles`` and canonical key (``keeper``), the lowest key in its group."""
    texts = corpus.select_keyed_bytes(docs)
    schema = f"{KEY_SCHEMA}, n_shingles long, fingerprint binary, bands array<long>"
    sketches = materialize(
        map_texts(texts, partial(_compute_sketches, matching=matching), schema)
    )
    representative = F.min(struct(*KEY_COLUMNS, "n_shingles", "bands")).alias("first")
    distinct_sets = (
        sketches.filter("n_shingles > 0").groupBy("fingerprint").agg(representative)
    )
    nodes = materialize(
        distinct_sets.select(
            monotonically_increasing_id().alias("node"), "fingerprint", "first.*"
        )
    )

    groups = _group_candidates(_find_candidates(nodes, texts, matching), matching)
    members = nodes.join(groups, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    members = materialize(
        members.select("fingerprint", "label", struct(*KEY_COLUMNS).alias("key"))
    )
    canonical_keys = join_summary(
        members, members.groupBy("label").agg(F.min("key").alias("keeper")), ["label"]
    )
    joined = sketches.join(canonical_keys, "fingerprint", "left")
    return joined.select(
        *KEY_COLUMNS,
        "n_shingles",
        coalesce("keeper", struct(*KEY_COLUMNS)).alias("keeper"),
    )


def _compute_sketches(docs: pa.RecordBatch, matching: NearDedupConfig) -> list:
    shingle_sets = [
        hash_shingles(text, matching.width) for text in docs["text"].to_pylist()
    ]
    bands = compute_band_hashes(
        compute_signatures(
            shingle_sets, matching.bands * matching.band_size, matching.seed
        ),
        matching.bands,
    )
    return [
        docs["id"],
        docs["version"],
        list(map(len, shingle_sets)),
        list(map(xxh3_128_digest, shingle_sets)),
        list(bands),
    ]


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, matching: NearDedupConfig
) -> DataFrame:
    """Return the nodes that share a bucket, each with its ``block``, ``weight``, shared ``buckets`` and ``text``."""
    memberships = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("node").alias("pivot"))
        .filter("size > 1")
    )
    node_buckets = collect_list(struct("size", "bucket", "pivot")).alias("buckets")
    bucketed = (
        memberships.join(materialize(shared_buckets), "bucket")
        .groupBy("node")
        .agg(node_buckets)
    )
    weights = nodes.select(
        "node",
        *KEY_COLUMNS,
        "n_shingles",
        (col("n_shingles") + _NODE_WEIGHT).alias("weight"),
    )
    candidates = stage(bucketed.join(weights, "node"))
    with_blocks = assign_weighted_blocks(
        candidates, [array_max("buckets")], col("weight"), matching.block_shingles
    )
    return stage(
        with_blocks.select("block", "row.*")
        .join(texts, KEY_COLUMNS)
        .drop(*KEY_COLUMNS)
        .dropDuplicates(["node"])
    )


def _group_candidates(candidates: DataFrame, matching: NearDedupConfig) -> DataFrame:
    """Assign each candidate ``node`` the ``label`` of its connected component."""
    memberships = candidates.select("node", "block", inline("buckets"))
    pivot_assignments = memberships.select(col("pivot").alias("node"), "block")
    labels = _merge_block_labels(
        candidates.withColumn("label", col("node")), pivot_assignments, matching
    )

    memberships = memberships.join(labels, "node")
    bucket_status = memberships.groupBy("bucket").agg(
        expr("min(label) < max(label) AND min(block) < max(block) AS unsettled")
    )
    memberships = materialize(
        join_summary(memberships, bucket_status.filter("unsettled"), ["bucket"], "semi")
    )
    if memberships.isEmpty():
        return labels
    memberships = materialize(
        memberships.join(
            _find_isolated_nodes(
                candidates.join(memberships, "node", "semi"), matching
            ),
            "node",
            "anti",
        )
    )

    group_sizes = memberships.groupBy("bucket", "label").count()
    largest_groups = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    minority_nodes = join_summary(memberships, largest_groups, ["bucket"]).filter(
        "label != largest AND node != pivot"
    )
    blocks = memberships.select("bucket", "block").distinct()
    remote_targets = (
        minority_nodes.withColumnRenamed("block", "home")
        .join(blocks, "bucket")
        .filter("block != home")
    )
    assignments = materialize(remote_targets.select("node", "block").distinct())
    return (
        labels
        if assignments.isEmpty()
        else _merge_block_labels(candidates.join(labels, "node"), assignments, matching)
    )


def _find_isolated_nodes(nodes: DataFrame, matching: NearDedupConfig) -> DataFrame:
    """Return nodes that share too few shingles with all other nodes combined to reach the similarity threshold."""
    n_slices = nodes.agg(F.sum("weight")).first()[0] // matching.block_shingles + 1
    partition_batch = partial(
        _partition_shingles, width=matching.width, n_slices=n_slices
    )
    partitioned = map_texts(
        nodes.select("node", "text"),
        partition_batch,
        "slice long, shingles array<long>, holders array<long>",
    )
    partial_counts = map_groups(
        partitioned.groupBy("slice"), _count_unshared_shingles, "node long, n_own long"
    )
    node_counts = (
        partial_counts.groupBy("node")
        .agg(F.sum("n_own").alias("n_own"))
        .join(nodes.select("node", "n_shingles"), "node")
    )
    return node_counts.filter(
        f"100 * (n_shingles - n_own) < {matching.percent} * n_shingles"
    )


def _partition_shingles(nodes: pa.RecordBatch, width: int, n_slices: int) -> list:
    shingle_sets = [
        hash_shingles(text, width).view(np.int64) for text in nodes["text"].to_pylist()
    ]
    shingles, owners = find_unique_owners(
        np.concatenate(shingle_sets),
        np.repeat(nodes["node"].to_numpy(), list(map(len, shingle_sets))),
    )
    order = np.argsort(shingles % n_slices)
    slices, starts = np.unique(shingles[order] % n_slices, return_index=True)
    offsets = np.append(starts, len(order))
    return [
        slices,
        pa.ListArray.from_arrays(offsets, shingles[order]),
        pa.ListArray.from_arrays(offsets, owners[order]),
    ]


def _count_unshared_shingles(dealt: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    _, owners = find_unique_owners(
        *(
            dealt[name].combine_chunks().flatten().to_numpy()
            for name in ("shingles", "holders")
        )
    )
    return np.unique(owners[owners != MULTIPLE_OWNERS], return_counts=True)


def _merge_block_labels(
    labelled: DataFrame, assignments: DataFrame, matching: NearDedupConfig
) -> DataFrame:
    """Verify each block in ``assignments`` together with the nodes replicated to it, and return the merged labels.

    If a block receives more replicas than fit in one task, they are split by a salt (the ``sitting`` column).
    """
    payload = ["label", col("buckets.bucket").alias("buckets"), "text"]
    weights = labelled.select("node", "weight", col("block").alias("home"))
    assignments = materialize(assignments.distinct().join(weights, "node"))
    replica_weight = F.sum(
        when(col("block") != col("home"), col("weight")).otherwise(0)
    )
    salt_counts = assignments.groupBy("block").agg(
        (floor(replica_weight / matching.block_shingles) + 1).alias("sittings")
    )
    salt_counts = materialize(salt_counts)

    all_salts = explode(sequence(lit(0), col("sittings") - 1))
    local_nodes = labelled.join(salt_counts, "block").select(
        "block", all_salts.alias("sitting"), *payload
    )
    salt = pmod(xxhash64("node"), col("sittings")).alias("sitting")
    remote_targets = (
        assignments.filter("block != home")
        .join(salt_counts, "block")
        .select("node", "block", salt)
    )
    replicas = remote_targets.join(labelled.select("node", *payload), "node").drop(
        "node"
    )

    salted_blocks = local_nodes.unionByName(replicas).groupBy("block", "sitting")
    edges = map_groups(
        salted_blocks,
        partial(_verify_candidates, matching=matching),
        "label long, root long",
    )
    roots = connected_components(edges).toDF("label", "root")
    return materialize(
        labelled.join(roots, "label", "left").select(
            "node", coalesce("root", "label").alias("label")
        )
    )


def _verify_candidates(nodes: pa.Table, matching: NearDedupConfig) -> list[np.ndarray]:
    shingle_sets = [
        hash_shingles(text, matching.width) for text in nodes["text"].to_pylist()
    ]
    labels = nodes["label"].to_numpy()
    roots = union_similar_sets(
        shingle_sets, nodes["buckets"].to_pylist(), labels, matching.percent
    )
    return [labels[labels != roots], roots[labels != roots]]
