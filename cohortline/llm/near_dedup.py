"""Near-duplicate detection with BagMinHash LSH banding, verifying every edge against the texts.

A *node* is a distinct bag of shingles, a *bucket* is the nodes that share a band key, and a
*cluster* is the nodes connected so far. Buckets are never capped or expanded into all their pairs:

1. Compare each node with one pivot per bucket, which resolves most buckets in linear time.
2. In buckets that still span several clusters, prune nodes that provably match no node of another
   cluster, such as pages that share only boilerplate.
3. Split buckets that are still large, such as pages from one template, into blocks and compare
   within each block. This takes linear time and finds most of the remaining merges.
4. Compare the rest exactly, in bounded-size tiles (block pairs) that emit only spanning edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm import arrays
from cohortline.llm.bag_minhash import Bags, compute_band_keys, weighted_jaccard
from cohortline.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_on_document_key,
    select_keyed_texts,
    select_kept_rows,
)
from cohortline.llm.workers import (
    make_batched_udf,
    eager_shuffle_cleanup,
    small_arrow_batches,
)
from cohortline.operators.components import connected_components
from cohortline.sources.storage import ScratchScope, limit_output_files, materialise

# Each node counts as at least this many shingles, which also bounds the number of nodes per tile.
_MIN_LOAD = 1024
# Tolerance on similarity upper bounds, so that rounding error cannot prune a valid edge.
_EPSILON = 1e-9
_MATRIX_COLUMNS = 8192
# A bucket is large if the nodes outside its largest cluster fill more blocks than this.
_LARGE_BUCKET_BLOCKS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair of similarity ``s`` shares a bucket with probability ``1 - (1 - s**band_slots)**bands``,
    by default 0.99994 at the threshold.

    Attributes:
        block_shingles: the approximate number of shingles in each of a tile's two blocks. It bounds
            task memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    block_shingles: int = 1 << 18


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        bags = Bags.of(batch, config.shingle_words)
        band_keys = compute_band_keys(bags, config.bands, config.band_slots)
        buckets = arrays.to_list_array(
            band_keys.reshape(-1), config.bands * np.arange(len(band_keys) + 1)
        )
        return arrays.to_struct_array(
            digest=bags.digests(), size=bags.sizes(), buckets=buckets
        )

    schema = "struct<digest binary, size long, buckets array<long>>"
    sketched = texts.withColumn(
        "sketch", make_batched_udf(texts.sparkSession, sketch_batch, schema)("text")
    )
    return sketched.select(
        F.monotonically_increasing_id().alias("row"), *DOCUMENT_KEY, "sketch.*"
    )


def _verify_pivot_pairs(
    pairs: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``(node, pivot)`` pairs whose weighted Jaccard similarity meets the threshold."""

    def compute_similarity(concatenated: pa.Array, left_bytes: pa.Array) -> pa.Array:
        data, offsets = arrays.to_byte_buffers(concatenated)
        split_offsets = np.sort(
            np.concatenate([offsets, offsets[:-1] + left_bytes.to_numpy()])
        )
        interleaved = arrays.from_byte_buffers(data, split_offsets, pa.string())
        left, right = (
            Bags.of(interleaved[side::2], config.shingle_words) for side in (0, 1)
        )
        return pa.array(weighted_jaccard(left, right))

    similarity_udf = make_batched_udf(pairs.sparkSession, compute_similarity, "double")
    pivot_texts = node_texts.selectExpr("node AS pivot", "text AS pivot_text")
    # Concatenate the two texts so that both count towards the batch size limit.
    similarity = similarity_udf(F.concat("text", "pivot_text"), F.octet_length("text"))
    with_texts = pairs.join(node_texts, "node").join(pivot_texts, "pivot")
    return with_texts.where(similarity >= config.threshold).select("node", "pivot")


def _with_cluster(df: DataFrame, *root_maps: DataFrame) -> DataFrame:
    """Add a ``cluster`` column by resolving each node through the node-to-root maps in order."""
    return _apply_root_maps(df.withColumn("cluster", F.col("node")), *root_maps)


def _apply_root_maps(df: DataFrame, *root_maps: DataFrame) -> DataFrame:
    for root_map in root_maps:
        lookup = broadcast_if_small(root_map.toDF("cluster", "root"))
        df = df.join(lookup, "cluster", "left")
        df = df.withColumn("cluster", F.coalesce("root", "cluster")).drop("root")
    return df


def _count_shared_shingles(
    nodes: DataFrame, config: SimilarityConfig, scratch: ScratchScope
) -> DataFrame:
    """Count the shingles of each node that also occur in a node of another cluster."""

    def extract_occurrences(batch: pa.Array) -> pa.Array:
        elements, offsets = Bags.of(batch, config.shingle_words).occurrences()
        return arrays.to_list_array(elements.view(np.int64), offsets)

    element = F.explode(
        make_batched_udf(nodes.sparkSession, extract_occurrences, "array<long>")("text")
    )
    elements = nodes.select("node", "cluster", element.alias("element"))
    shared_elements = scratch.store(_find_multi_cluster_keys(elements, "element"))
    matched = elements.join(broadcast_if_small(shared_elements), "element", "left_semi")
    return matched.groupBy("node").agg(F.count("*").alias("shared"))


def _find_multi_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    flagged = df.groupBy(key).agg(
        (F.min("cluster") != F.max("cluster")).alias("several")
    )
    return flagged.where("several").select(key)


def _plan_bucket_layouts(
    members: DataFrame, config: SimilarityConfig, scratch: ScratchScope
) -> DataFrame:
    """For each multi-cluster bucket, count the blocks needed for its largest cluster and the rest."""
    load = F.greatest("size", F.lit(_MIN_LOAD))
    unshared = F.col("size") - F.col("shared")
    return scratch.store(
        members.groupBy("bucket", "cluster")
        .agg(F.sum(load).alias("load"), F.min(unshared).alias("private"))
        .groupBy("bucket")
        .agg(
            F.max_by("cluster", "load").alias("largest"),
            F.ceil(F.max("load") / config.block_shingles).alias("largest_blocks"),
            F.ceil((F.sum("load") - F.max("load")) / config.block_shingles).alias(
                "rest_blocks"
            ),
            F.min("private").alias("least_private"),
        )
        .where(F.col("rest_blocks") > 0)
    )


def _select_candidate_members(
    members: DataFrame, layouts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Join members to their bucket layout and keep those that could still meet the threshold."""
    # The other node's unshared shingles add to the union but never to the intersection.
    upper_bound = F.col("shared") / (F.col("size") + F.col("least_private"))
    with_layout = members.join(broadcast_if_small(layouts), "bucket")
    return with_layout.where(upper_bound + _EPSILON >= config.threshold)


def _lone_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each node to one tile per bucket, salting by bucket so that its neighbours vary."""
    block = F.pmod(
        F.xxhash64("node", "bucket"), F.col("rest_blocks") + F.col("largest_blocks")
    )
    return candidates.select(
        "bucket", block.alias("low"), block.alias("high"), "node", "cluster"
    )


def _tiles(candidates: DataFrame) -> DataFrame:
    """Assign nodes to tiles so that every candidate pair in a bucket shares a tile.

    A bucket's largest cluster and its other nodes are split into separate blocks. Blocks of the
    largest cluster are not paired with each other, so a huge near-duplicate group has linear cost.
    """
    in_largest = F.col("cluster") == F.col("largest")
    n_rest = F.col("rest_blocks")
    n_largest = F.col("largest_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(in_largest, n_rest + F.pmod(node_hash, n_largest)).otherwise(
        F.pmod(node_hash, n_rest)
    )
    n_partners = F.when(in_largest, n_rest).otherwise(n_rest + n_largest)
    return (
        candidates.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
        )
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select("bucket", "low", "high", "node", "cluster")
    )


def _compute_overlaps(
    bags: Bags, clusters: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Compute each probe bag's intersection size with the bags of other clusters by matrix product."""
    elements, offsets = bags.occurrences()
    order = np.argsort(elements)
    elements = elements[order]
    bag_ids = arrays.offsets_to_row_indices(offsets)[order]
    run_starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
    counts = np.diff(run_starts, append=len(order))
    cluster_ids = clusters[bag_ids]
    is_shared = np.minimum.reduceat(cluster_ids, run_starts) != np.maximum.reduceat(
        cluster_ids, run_starts
    )
    bag_ids = bag_ids[np.repeat(is_shared, counts)]
    column_offsets = arrays.counts_to_offsets(counts[is_shared])
    overlaps = np.zeros((len(probes), len(clusters)))
    for start in range(0, len(column_offsets) - 1, _MATRIX_COLUMNS):
        chunk_offsets = column_offsets[start : start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((len(clusters), len(chunk_offsets) - 1), np.float32)
        incidence[
            bag_ids[chunk_offsets[0] : chunk_offsets[-1]],
            arrays.offsets_to_row_indices(chunk_offsets),
        ] = 1
        overlaps += incidence[probes] @ incidence.T
    return overlaps


def _find_spanning_edges(
    bags: Bags, clusters: np.ndarray, threshold: float
) -> np.ndarray:
    """Return edges from clusters to the smallest cluster id in their connected component."""
    cluster_ids, labels, counts = np.unique(
        clusters, return_inverse=True, return_counts=True
    )
    probes = np.flatnonzero(labels != counts.argmax())
    sizes = bags.sizes()
    overlaps = _compute_overlaps(bags, labels, probes)
    probe_idx, match_idx = np.nonzero(
        overlaps / (sizes[probes, None] + sizes - overlaps) >= threshold
    )
    edges = labels[np.stack([probes[probe_idx], match_idx])]
    roots = np.arange(len(cluster_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return np.stack([cluster_ids, cluster_ids[roots]], axis=1)[
        cluster_ids != cluster_ids[roots]
    ]


def _merge_remaining_clusters(
    members: DataFrame,
    node_texts: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchScope,
) -> list[DataFrame]:
    """Return root maps that merge clusters along the edges that the pivot comparisons missed."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        bags = Bags.of(tile["text"].combine_chunks(), config.shingle_words)
        edges = _find_spanning_edges(bags, tile["cluster"].to_numpy(), config.threshold)
        return pa.table({"node": edges[:, 0], "root": edges[:, 1]})

    def compute_root_map(tiles: DataFrame) -> DataFrame:
        by_tile = tiles.join(node_texts, "node").groupBy("bucket", "low", "high")
        edges = by_tile.applyInArrow(find_tile_edges, "node long, root long")
        return connected_components(edges, scratch.max_files)

    unresolved_buckets = scratch.store(_find_multi_cluster_keys(members, "bucket"))
    members = members.join(
        broadcast_if_small(unresolved_buckets), "bucket", "left_semi"
    )
    nodes = scratch.store(members.select("node", "cluster").distinct())
    unresolved_texts = node_texts.join(broadcast_if_small(nodes), "node")
    shared_counts = scratch.store(
        _count_shared_shingles(unresolved_texts, config, scratch)
    )
    candidates = members.join(broadcast_if_small(shared_counts), "node")
    candidates = candidates.where(
        F.col("shared") / F.col("size") + _EPSILON >= config.threshold
    )
    layouts = _plan_bucket_layouts(candidates, config, scratch)
    root_maps = []
    large_buckets = layouts.where(F.col("rest_blocks") > _LARGE_BUCKET_BLOCKS)
    if not large_buckets.isEmpty():
        root_maps = [
            compute_root_map(
                _lone_blocks(
                    _select_candidate_members(candidates, large_buckets, config)
                )
            )
        ]
        candidates = _apply_root_maps(candidates, *root_maps)
        layouts = _plan_bucket_layouts(candidates, config, scratch)
    return [
        *root_maps,
        compute_root_map(
            _tiles(_select_candidate_members(candidates, layouts, config))
        ),
    ]


def _build_root_maps(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, scratch: ScratchScope
) -> list[DataFrame]:
    """Return root maps that, applied in order, resolve each node to the smallest id in its class."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    pivots = scratch.store(
        node_ranges.where(F.col("pivot") != F.col("last")).drop("last")
    )
    members = members.join(broadcast_if_small(pivots), "bucket")
    non_pivots = scratch.store(members.where(F.col("node") != F.col("pivot")))

    paired_nodes = non_pivots.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    node_keys = scratch.store(
        nodes.select("node", *DOCUMENT_KEY).join(paired_nodes, "node")
    )
    matched_texts = join_on_document_key(texts, node_keys, "inner").select(
        "node", "text"
    )
    node_texts = scratch.store(matched_texts.dropDuplicates(["node"]))

    edges = _verify_pivot_pairs(
        non_pivots.select("node", "pivot").distinct(), node_texts, config
    )
    roots = connected_components(edges, scratch.max_files)
    return [
        roots,
        *_merge_remaining_clusters(
            _with_cluster(non_pivots, roots), node_texts, config, scratch
        ),
    ]


def _assign_duplicate_classes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    spark = texts.sparkSession
    with small_arrow_batches(spark), eager_shuffle_cleanup(
        spark
    ), ScratchScope() as scratch:
        # Materialise the row ids so that a task retry cannot assign them differently.
        sketches = scratch.store(_compute_sketches(texts, config))
        # No later table is larger than the corpus, so cap file counts at its partition count.
        scratch.max_files = len(sketches.inputFiles())
        bags = sketches.groupBy("digest").agg(
            F.min("row").alias("first"), F.count("*").alias("n")
        )
        duplicate_bags = scratch.store(bags.where(F.col("n") > 1).drop("n"))
        rows = sketches.join(broadcast_if_small(duplicate_bags), "digest", "left")
        rows = rows.withColumn("node", F.coalesce("first", "row"))
        root_maps = _build_root_maps(
            rows.where(F.col("node") == F.col("row")), texts, config, scratch
        )
        rows = materialise(
            _with_cluster(rows, *root_maps).select("row", *DOCUMENT_KEY, "cluster")
        )

    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, "row")
    groups = rows.groupBy("cluster").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    groups = materialise(
        limit_output_files(groups.where(F.col("n") > 1), scratch.max_files)
    )
    return rows.join(broadcast_if_small(groups), "cluster", "left").select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("n", F.lit(1)).alias("class_size"),
        (F.col("row") == F.coalesce("first.row", "row")).alias("kept"),
        "text_hash",
    )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into duplicate classes, the connected components of the similarity graph.

    Similarity is the weighted Jaccard index of the texts' bags of lower-cased word shingles. A text
    with fewer words than a shingle matches only texts with the same words, and all texts without
    words, including nulls, form one class. Null ids sort last. Identical rows count as duplicates,
    and exactly one row per class is kept. Texts are never truncated, and sketching uses about 20
    bytes of worker memory per input byte.

    Returns:
        For every row ``doc_id``, ``class_id`` (the class's smallest id), ``class_size``, ``kept``.
    """
    return _assign_duplicate_classes(
        select_keyed_texts(docs, id_col, text_col), config
    ).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as kept, one per class, unchanged."""
    assignments = _assign_duplicate_classes(
        select_keyed_texts(docs, id_col, text_col), config
    )
    return select_kept_rows(docs, assignments, id_col, text_col)
