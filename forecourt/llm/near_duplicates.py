"""Group near-duplicate documents using min-max hash LSH, verified on full shingle sets.

Only connected components are needed, so candidate pairs are never enumerated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each LSH bucket gets a hub: the member whose buckets have the largest total size. The union
   of the buckets assigned to a hub is its neighbourhood.
3. Each document is compared with the hub it shares the most buckets with. This connects
   a group of near-duplicates of any size in linear time.
4. If a neighbourhood still contains several groups, documents outside the largest group are
   compared with all members of the neighbourhood, so no edge within a bucket is missed.

Comparisons run in tiles of bounded size, and each tile emits only a spanning forest.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import materialize
from forecourt.llm.batches import iter_text_chunks, map_partitions, with_text_columns
from forecourt.llm.components import connected_components
from forecourt.llm.minmax_hash import band_keys, shingle_sets, with_signatures
from forecourt.llm.words import counts_to_offsets, offsets_to_row_indices, run_offsets
from forecourt.operators.joins import join_summary, can_broadcast

# Approximate maximum number of documents per block, however short they are.
_BLOCK_DOCUMENTS = 600
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With 32 bands of 4 rows, the false negative rate is about 5e-6 for a pair at 75% similarity
    and 5e-8 at 80%. ``block_shingles`` only controls the tile size.
    """

    percent: int = 75
    shingle_words: int = 5
    permutations: int = 64
    band_rows: int = 4
    block_shingles: int = 250_000


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product.

    Shingles that occur in only one set are skipped, so only off-diagonal entries are exact.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freq = np.diff(run_offsets(shingles[order]))
    rows = offsets_to_row_indices(
        counts_to_offsets([len(members) for members in sets])
    )[order]
    rows = rows[np.repeat(doc_freq > 1, doc_freq)]
    offsets = counts_to_offsets(doc_freq[doc_freq > 1])
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, len(offsets) - 1, _SHINGLES_PER_PRODUCT):
        chunk_offsets = offsets[start : start + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((len(sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            rows[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_row_indices(chunk_offsets),
        ] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _find_spanning_edges(
    groups: np.ndarray, sets: Sequence[np.ndarray], threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges between groups whose sets meet the Jaccard similarity threshold."""
    sizes = np.array([len(members) for members in sets])
    adjacency = (100 + threshold_percent) * _intersection_sizes(
        sets
    ) >= threshold_percent * (sizes[:, None] + sizes)
    unvisited = adjacency.any(axis=0)
    while unvisited.any():
        reached = frontier = np.arange(len(sets)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~reached
            reached = reached | frontier
        unvisited &= ~reached
        root, *other_groups = sorted(set(groups[reached].tolist()))
        yield from ((group, root) for group in other_groups)


def _find_candidate_neighbours(
    distinct_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the documents in each hub's neighbourhood.

    Returns ``hub``, ``doc_id``, the document's ``weight`` for block sizing, and ``buckets``,
    the number of that hub's buckets containing the document.
    """
    keys = band_keys("signature", config.permutations, config.band_rows)
    weight = F.greatest("n_shingles", F.lit(config.block_shingles // _BLOCK_DOCUMENTS))
    banded = distinct_docs.select(
        "doc_id", weight.alias("weight"), F.explode(keys).alias("bucket")
    )
    bucket_sizes = banded.groupBy("bucket").count().filter("count > 1")
    collisions = materialize(
        join_summary(banded, bucket_sizes, ["bucket"]).filter("count > 1")
    )
    hub_scores = collisions.groupBy("doc_id").agg(
        F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets")
    )
    hubs = (
        hub_scores.select("doc_id", "company", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("hub"))
    )
    by_hub_and_doc = join_summary(collisions, hubs, ["bucket"]).groupBy(
        "hub", "doc_id", "weight"
    )
    return by_hub_and_doc.agg(F.count("*").alias("buckets"))


def _count_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count the probe blocks (``probing``) and non-probe blocks (``resting``) for each hub."""

    def count_blocks_where(condition: Column) -> Column:
        fractional_blocks = (
            F.sum(F.when(condition, F.col("weight")).otherwise(0))
            / config.block_shingles
        )
        return F.least(F.ceil(fractional_blocks), F.count_if(condition))

    is_probe = F.col("is_probe")
    return members.groupBy("hub").agg(
        count_blocks_where(is_probe).alias("probing"),
        count_blocks_where(~is_probe).alias("resting"),
    )


def _verify_candidate_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each probe with all members of its hub and return edges between matching groups.

    A tile is a pair of blocks from the same hub, at least one of which is a probe block.
    """
    n_probe_blocks = F.col("probing")
    n_other_blocks = F.col("resting")
    block = F.col("block")
    doc_hash = F.xxhash64("doc_id")
    is_probe = F.col("is_probe")
    assigned_block = F.when(is_probe, F.pmod(doc_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + F.pmod(doc_hash, n_other_blocks)
    )
    partner_limit = F.when(
        is_probe, n_probe_blocks + F.greatest(n_other_blocks, F.lit(1))
    ).otherwise(n_probe_blocks)
    tile = F.xxhash64("hub", F.least(block, "partner"), F.greatest(block, "partner"))
    tiles = (
        join_summary(members, _count_blocks(members, config), ["hub"])
        .filter(n_probe_blocks > 0)
        .withColumn("block", assigned_block)
        .withColumn(
            "partner",
            F.explode(F.array_remove(F.sequence(F.lit(0), partner_limit - 1), block)),
        )
        .select("doc_id", "group", tile.alias("tile"))
    )
    shingle_size = config.shingle_words
    threshold_percent = config.percent

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int]]:
        rows = (
            row
            for batch in batches
            for text, tile, group in iter_text_chunks(*batch.columns)
            for row in zip(
                tile.to_pylist(), group.to_pylist(), shingle_sets(text, shingle_size)
            )
        )
        for _, tile_rows in groupby(rows, lambda row: row[0]):
            _, groups, sets = zip(*tile_rows)
            if len(set(groups)) > 1:
                yield from _find_spanning_edges(
                    np.array(groups), sets, threshold_percent
                )

    tile_texts = tiles.join(texts, "doc_id").select("text", "tile", "group")
    partitioned = tile_texts.repartition("tile").sortWithinPartitions("tile")
    return map_partitions(partitioned, find_partition_edges, "node bigint, root bigint")


def _assign_to_closest_hubs(neighbours: DataFrame) -> DataFrame:
    """Assign each document to the hub it shares the most buckets with, and mark hubs as probes."""
    closest = (
        neighbours.filter("doc_id != hub")
        .groupBy("doc_id", "weight")
        .agg(F.min_by("hub", F.struct(-F.col("buckets"), "hub")).alias("hub"))
    )
    hub_ids = closest.select("hub").distinct()
    hubs = neighbours.filter("doc_id = hub").drop("buckets").join(hub_ids, "hub")
    member_columns = {
        "group": F.col("doc_id"),
        "is_probe": F.col("doc_id") == F.col("hub"),
    }
    return closest.unionByName(hubs).withColumns(member_columns)


def _find_unresolved_neighbourhoods(
    neighbours: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of neighbourhoods that still contain multiple groups.

    Members outside the group with the largest total weight are marked as probes.
    """
    members = neighbours.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "hub", "doc_id", "weight", F.coalesce("root", "doc_id").alias("group")
    )
    largest_groups = (
        members.groupBy("hub", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hub")
        .agg(
            F.max_by("group", F.struct("weight", "group")).alias("main"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    is_probe = (F.col("group") != F.col("main")).alias("is_probe")
    return (
        join_summary(members, largest_groups, ["hub"])
        .filter("n > 1")
        .select(*members.columns, is_probe)
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune candidates from oversized neighbourhoods caused by a common passage of text.

    A match requires at least ``config.percent`` percent of a document's shingles to occur in the
    other document. A document that falls short of this against all other groups in the oversized
    neighbourhoods combined cannot gain an edge, so it is safe to drop from them.
    """
    oversized_hubs = materialize(
        _count_blocks(members, config).filter("probing > 2").select("hub")
    )
    if oversized_hubs.isEmpty():
        return members
    candidates = members.join(oversized_hubs, "hub", "left_semi")
    shingle_size = config.shingle_words

    def compute_shingles(chunk: pa.Array) -> dict[str, Any]:
        return {
            "shingles": [
                hashes.view(np.int64) for hashes in shingle_sets(chunk, shingle_size)
            ]
        }

    candidate_texts = texts.join(
        candidates.select("doc_id", "group").distinct(), "doc_id"
    )
    shingled = with_text_columns(
        candidate_texts, compute_shingles, "shingles array<bigint>"
    )
    doc_shingles = materialize(shingled.drop("text")).select(
        "doc_id",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_shared")
    )
    viable_docs = (
        join_summary(doc_shingles, shingle_flags.filter("is_shared"), ["shingle"])
        .filter("is_shared")
        .groupBy("doc_id", F.col("size").cast("bigint").alias("size"))
        .count()
        .filter(100 * F.col("count") >= config.percent * F.col("size"))
    )
    other_members = members.join(oversized_hubs, "hub", "left_anti")
    return materialize(
        other_members.unionByName(candidates.join(viable_docs, "doc_id", "left_semi"))
    )


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. Documents match if their
    shingle sets have a Jaccard similarity of at least ``config.percent`` percent. A component is
    identified by its smallest ``doc_id``, and that document is kept.

    A text that is null or has no words matches nothing. Rows with the same id count as one
    document and get the same component. A row with a null id is kept, with a null component.
    """
    texts = documents.select("doc_id", "text")
    signatures = with_signatures(texts, config.shingle_words, config.permutations)
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    signatures = materialize(signatures.drop("text"))
    by_shingle_set = signatures.filter(is_matchable).groupBy(
        "set_digest", "n_shingles", "signature"
    )
    distinct_docs = materialize(by_shingle_set.agg(F.min("doc_id").alias("doc_id")))

    neighbours = materialize(_find_candidate_neighbours(distinct_docs, config))
    candidate_texts = materialize(
        texts.join(neighbours.select("doc_id"), "doc_id", "left_semi")
    )
    hub_edges = _verify_candidate_edges(
        materialize(_assign_to_closest_hubs(neighbours)), candidate_texts, config
    )
    roots = connected_components(hub_edges)
    unresolved = _prune_candidates(
        materialize(_find_unresolved_neighbourhoods(neighbours, roots)),
        candidate_texts,
        config,
    )
    extra_edges = materialize(
        _verify_candidate_edges(unresolved, candidate_texts, config)
    )
    if not extra_edges.isEmpty():
        roots = connected_components(roots.unionByName(extra_edges))

    components = distinct_docs.join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    ).select("set_digest", F.coalesce("root", "doc_id").alias("root"))
    component_id = F.when(is_matchable, F.col("root")).otherwise(F.col("doc_id"))
    return join_summary(signatures, components, ["set_digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as ``kept``, with all their columns."""
    duplicate_ids = (
        group_near_duplicates(documents, config).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = materialize(duplicate_ids)
    if can_broadcast(duplicate_ids):
        duplicate_ids = F.broadcast(duplicate_ids)
    return documents.join(duplicate_ids, "doc_id", "left_anti")
