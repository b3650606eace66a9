"""Cluster near-duplicate documents with weighted MinHash LSH, verifying candidates by exact weighted Jaccard similarity.

1. Deduplicate documents with identical word sequences, keeping one canonical document for each.
2. Convert the canonical documents to TF-IDF vectors over word shingles. Prune texts with too much weight in unique
   shingles, since they can't be similar to any other text.
3. MinHash and band the remaining vectors. Each LSH bucket has a pivot, and all buckets that share a pivot form its
   neighborhood.
4. Compare each neighborhood member with its pivot, which connects a cluster of any size in linear time. Large
   neighborhoods are salted, and each task processes pairs from many neighborhoods in one batch.
5. Compare members still outside their neighborhood's largest cluster with its other members, in tiles of bounded
   size. This covers every pair that shares a bucket without materializing those pairs as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from inkmill.llm.arrays import splitmix64, lengths_to_offsets, ragged_arange
from inkmill.llm.batches import map_text_batches, to_struct_array, to_valid_utf8
from inkmill.llm.frames import deduplicate_by_key, materialize
from inkmill.llm.shingle_weights import tf_idf_vectors
from inkmill.llm.weighted_jaccard import (
    compute_band_keys,
    compute_paired_similarities,
    compute_similarity_matrix,
)
from inkmill.llm.words import SHINGLE_WORDS, hash_shingles
from inkmill.operators.columns import named, project
from inkmill.operators.graphs import connected_components
from inkmill.operators.keyed import lookup
from inkmill.operators.parallel import ensure_parallelism

# A pivot is replicated once per MEMBERS_PER_SALT members, up to SALTS_PER_PARTITION replicas per shuffle partition.
MEMBERS_PER_SALT = 8
SALTS_PER_PARTITION = 4

# Approximate shingle budget for each side of a tile. A fixed overhead per vector also bounds the pairs in a tile.
TILE_SHINGLES = 300_000
VECTOR_OVERHEAD = 300

# Maximum load of a tile's right block, as a multiple of the probing members' total load.
TILE_ASPECT = 4

# Number of bins (rings) used to group a neighborhood's members by their similarity to the pivot.
RINGS = 50


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default bands miss 1 in 20,000 pairs at similarity 0.8, and fewer above."""

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 25
    band_rows: int = 5


def _with_canonical_ids(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each `doc_id`, its shingle count (`size`) and the minimum id with the same word sequence (`original`)."""

    def compute_digests(batch: pa.Array) -> pa.Array:
        hashes, sizes = hash_shingles(batch, shingle_words)
        positional_hashes = splitmix64(hashes ^ splitmix64(ragged_arange(0, sizes)))
        starts = lengths_to_offsets(sizes)[:-1]
        high, low = (
            np.add.reduceat(half, starts).view(np.int64)
            for half in (positional_hashes, splitmix64(positional_hashes))
        )
        return to_struct_array(high=high, low=low, size=sizes)

    digest_col = map_text_batches(
        "text", compute_digests, "struct<high bigint, low bigint, size bigint>"
    )
    digests = materialize(
        project(texts, "doc_id", digest=digest_col).select("doc_id", "digest.*")
    )
    canonical_ids = digests.groupBy("high", "low").agg(
        F.min("doc_id").alias("original")
    )
    return materialize(
        lookup(digests, canonical_ids, ["high", "low"]).select(
            "doc_id", "size", "original"
        )
    )


def _build_pivot_neighborhoods(
    vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each `pivot` with every other `doc_id` in its LSH buckets, along with that vector's tile cost (`load`).

    A bucket's pivot is the member with the smallest fraction of weight in unique shingles, since it is the most likely
    original of the others.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            band_keys = compute_band_keys(batch, config.bands, config.band_rows)
            member_columns = {
                "doc_id": batch["doc_id"].to_numpy(),
                "load": batch["shingles"].value_lengths().to_numpy() + VECTOR_OVERHEAD,
                "own_share": batch["private"].to_numpy() / batch["total"].to_numpy(),
            }
            repeated = {
                name: np.repeat(values, config.bands)
                for name, values in member_columns.items()
            }
            yield pa.record_batch({**repeated, "bucket": band_keys.ravel()})

    banded = materialize(
        ensure_parallelism(vectors).mapInArrow(
            assign_buckets, "doc_id bigint, load int, own_share double, bucket bigint"
        )
    )
    buckets = banded.groupBy("bucket").agg(
        *named(
            pivot=min_by("doc_id", struct("own_share", "doc_id")), members=count("*")
        )
    )
    shared_buckets = buckets.filter("members > 1").select("bucket", "pivot")
    members = lookup(banded, shared_buckets, "bucket", "inner").filter(
        "doc_id != pivot"
    )
    return materialize(members.select("pivot", "doc_id", "load").distinct())


def _with_similarity_to_pivot(
    neighborhoods: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Add each neighborhood member's exact `similarity` to its pivot."""

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            similarity = compute_paired_similarities(pairs["member"], pairs["centre"])
            yield pairs.select(["pivot", "doc_id", "load"]).append_column(
                "similarity", pa.array(similarity)
            )

    vector = struct("shingles", "weights", "total")
    max_salts = lit(
        SALTS_PER_PARTITION
        * int(neighborhoods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salts = neighborhoods.groupBy("pivot").agg(
        least(ceil(count("*") / MEMBERS_PER_SALT), max_salts).alias("salts")
    )
    salted = lookup(neighborhoods, salts, "pivot", "inner").withColumn(
        "salt", pmod(xxhash64("doc_id"), "salts")
    )
    members = project(
        salted.join(vectors, "doc_id"), "pivot", "salt", "doc_id", "load", member=vector
    )
    pivots = project(vectors, pivot="doc_id", centre=vector).join(salts, "pivot")
    replicated_pivots = project(
        pivots, "pivot", "centre", salt=explode(expr("sequence(0, salts - 1)"))
    )
    pairs = members.join(replicated_pivots.hint("merge"), ["pivot", "salt"])
    return materialize(
        pairs.mapInArrow(
            score_pairs, "pivot bigint, doc_id bigint, load int, similarity double"
        )
    )


def _relabel_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `group` with the id of its connected component, if it has one."""
    joined = lookup(rows, components.withColumnRenamed("node", "group"), "group")
    return joined.withColumn("group", coalesce("component", "group")).drop("component")


def _filter_link_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Keep members that could still link two clusters, flagging those outside their neighborhood's largest as `probing`.

    Jaccard distance satisfies the triangle inequality, so two similar members are at similar distances from their
    pivot. A member is pruned if all members within that range already belong to its cluster.
    """
    ring_radius = int((1 - threshold) * RINGS + 1e-9) + 1
    binned = members.withColumn("ring", floor(col("similarity") * RINGS))
    window = (
        Window.partitionBy("pivot")
        .orderBy("ring")
        .rangeBetween(-ring_radius, ring_radius)
    )
    rings = binned.groupBy("pivot", "ring").agg(
        *named(least=F.min("group"), greatest=F.max("group"))
    )
    ring_flags = project(
        rings,
        "pivot",
        "ring",
        is_mixed=F.min("least").over(window) < F.max("greatest").over(window),
    )
    candidates = materialize(
        lookup(binned, ring_flags.filter("is_mixed"), ["pivot", "ring"], "left_semi")
    )

    group_sizes = candidates.groupBy("pivot", "group").count()
    largest_groups = group_sizes.groupBy("pivot").agg(
        max_by("group", struct("count", "group")).alias("largest")
    )
    is_probing = col("group") != col("largest")
    return project(
        lookup(candidates, largest_groups, "pivot"),
        "pivot",
        "doc_id",
        "load",
        "group",
        probing=is_probing,
    )


def _spanning_links(
    left_groups: np.ndarray, right_groups: np.ndarray, is_similar: np.ndarray
) -> pa.Table:
    """Reduce a tile's similar pairs to at most one edge per group, preserving the connected components."""
    groups, group_indices = np.unique(
        np.concatenate((left_groups, right_groups)), return_inverse=True
    )
    rows, columns = np.nonzero(is_similar & (left_groups[:, None] != right_groups))
    src = group_indices[rows]
    dst = group_indices[len(left_groups) + columns]
    root = np.arange(len(groups))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    has_parent = groups != groups[root]
    return pa.table({"source": groups[has_parent], "target": groups[root[has_parent]]})


def _tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its blocks and `tiles`, dropping neighborhoods that have no `probing` members.

    A tile compares a left block of probing members with a right block drawn from all members. Right blocks are small
    when there are few probing members, so even a neighborhood that would fit in one task is distributed across many.
    """

    def count_blocks(load: Column, block_load: Column) -> Column:
        return least(ceil(F.sum(load) / block_load), count(load))

    probing_load = when(col("probing"), col("load"))
    max_load = lit(TILE_SHINGLES)
    right_load = least(TILE_ASPECT * F.sum(probing_load), max_load)
    counts = named(
        lefts=count_blocks(probing_load, max_load),
        rights=count_blocks(col("load"), right_load),
    )
    assigned = lookup(
        members,
        members.groupBy("pivot").agg(*counts).filter("lefts > 0"),
        "pivot",
        "inner",
    ).selectExpr(
        "*",
        "IF(probing, pmod(xxhash64(doc_id), lefts), -1) AS own_left",
        "pmod(xxhash64(doc_id), rights) AS own_right",
    )
    left_tiles = "IF(probing, transform(sequence(0, rights - 1), other -> struct(own_left, other)), array())"
    right_tiles = "transform(sequence(0, lefts - 1), other -> struct(other, own_right))"
    tiles_type = "array<struct<left_block bigint, right_block bigint>>"
    return assigned.withColumn(
        "tiles",
        expr(
            f"array_union(CAST({left_tiles} AS {tiles_type}), CAST({right_tiles} AS {tiles_type}))"
        ),
    )


def _links_in_tiles(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find edges between groups by comparing each neighborhood's `probing` members with all of its members."""

    def find_edges(rows: pa.Table) -> pa.Table:
        left = np.flatnonzero(
            rows["own_left"].to_numpy() == rows["left_block"].to_numpy()
        )
        right = np.flatnonzero(
            rows["own_right"].to_numpy() == rows["right_block"].to_numpy()
        )
        groups = rows["group"].to_numpy()
        return _spanning_links(
            groups[left],
            groups[right],
            compute_similarity_matrix(rows, left, right) >= threshold,
        )

    tiled = (
        _tiles(members)
        .join(vectors, "doc_id")
        .select("*", inline("tiles"))
        .drop("tiles")
    )
    by_tile = tiled.groupBy("pivot", "left_block", "right_block")
    return materialize(by_tile.applyInArrow(find_edges, "source bigint, target bigint"))


def _cluster_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute `duplicate_groups` for texts whose ids are already unique."""
    texts = ensure_parallelism(
        project(texts, doc_id=col("doc_id").cast("bigint"), text=to_valid_utf8())
    )
    documents = _with_canonical_ids(texts, config.shingle_words)
    exact_duplicates = materialize(
        documents.filter("doc_id != original").select("doc_id")
    )
    sizes = documents.filter("doc_id = original").select("doc_id", "size")
    vectors = tf_idf_vectors(
        texts.join(exact_duplicates, "doc_id", "left_anti"), sizes, config.shingle_words
    )
    vectors = materialize(
        vectors.filter(
            (col("total") - col("private")) / col("total") >= config.threshold
        )
    )

    members = _with_similarity_to_pivot(
        _build_pivot_neighborhoods(vectors, config), vectors
    )
    pivot_matches = members.filter(col("similarity") >= config.threshold)
    pivot_components = connected_components(
        project(pivot_matches, source="doc_id", target="pivot")
    )

    candidates = _filter_link_candidates(
        _relabel_groups(members.withColumn("group", col("doc_id")), pivot_components),
        config.threshold,
    )
    tile_components = connected_components(
        _links_in_tiles(candidates, vectors, config.threshold)
    )
    clustered = _relabel_groups(
        _relabel_groups(
            project(documents, "doc_id", group="original"), pivot_components
        ),
        tile_components,
    )
    return project(clustered, "doc_id", cluster_id="group")


def duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Map each integer `doc_id` to a `cluster_id`, the minimum id in its connected component of near duplicates.

    Case and whitespace are normalized, so null, empty and blank texts are duplicates of each other. A text shorter than
    one shingle matches only its exact duplicates. Document frequencies count distinct texts. Rows with a null id are
    excluded, and rows that share an id are deduplicated to the one with the greatest text. Other columns are ignored.
    """
    return _cluster_texts(
        deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text"), config
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the minimum id in each `duplicate_groups` cluster, preserving all columns.

    Rows with a null id are always kept.
    """
    unique_docs = deduplicate_by_key(documents, "doc_id", "text")
    duplicate_ids = materialize(
        _cluster_texts(unique_docs, config)
        .filter("doc_id != cluster_id")
        .select("doc_id")
    )
    return documents.filter("doc_id IS NULL").unionByName(
        unique_docs.join(duplicate_ids, "doc_id", "left_anti")
    )
