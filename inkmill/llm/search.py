"""Exact top-k search by integer inner product, using term-at-a-time scoring over an inverted index."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from inkmill.llm.arrays import from_lists, lengths_to_offsets, row_indices, runs
from inkmill.llm.frames import deduplicate_by_key
from inkmill.operators.columns import project
from inkmill.operators.keyed import top_per_group

# Target postings per block. Each task holds one query block and one corpus block in memory.
BLOCK_POSTINGS = 500_000


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each `embedding` to a sparse vector (`vec_id`, `terms`, `weights`) of its nonzero floor(scale * x) values.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The rest are deduplicated by
    `vec_id`, keeping the vector that sorts highest. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = deduplicate_by_key(
        embeddings.select("vec_id", "embedding").filter(is_finite),
        "vec_id",
        "embedding",
    )

    def to_posting(component: Column, term: Column) -> Column:
        return struct(
            term.alias("term"), floor(component.cast("double") * scale).alias("weight")
        )

    postings = F.filter(
        transform("embedding", to_posting), lambda posting: posting.weight != 0
    )
    sparse_df = project(valid_df, "vec_id", postings=postings)
    return project(
        sparse_df, "vec_id", terms="postings.term", weights="postings.weight"
    )


def _build_inverted_index(
    vectors: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    (terms, lengths), (weights, _) = from_lists(vectors["terms"]), from_lists(
        vectors["weights"]
    )
    order = np.argsort(terms, kind="stable")
    starts, _ = runs(terms[order])
    posting_lists = (
        np.split(values[order], starts[1:])
        for values in (row_indices(lengths), weights.astype(np.int64))
    )
    return dict(zip(terms[order[starts]].tolist(), zip(*posting_lists)))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        (np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold))
    )[:k]


def _search_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    corpus = corpus.sort_by("vec_id")
    ids = corpus["vec_id"].to_numpy()
    inverted_index = _build_inverted_index(corpus)
    (terms, lengths), (weights, _) = from_lists(queries["terms"]), from_lists(
        queries["weights"]
    )
    offsets = lengths_to_offsets(lengths)
    results = np.empty((2, len(queries), min(k, len(ids))), np.int64)
    for query_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(terms[start:end].tolist(), weights[start:end].tolist()):
            if term in inverted_index:
                posting_rows, posting_weights = inverted_index[term]
                np.add.at(scores, posting_rows, weight * posting_weights)
        top_indices = _top_k_indices(scores, k)
        results[:, query_index] = ids[top_indices], scores[top_indices]
    query_ids = np.repeat(
        queries["vec_id"].to_numpy().astype(np.int64), results.shape[2]
    )
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": results[0].ravel(),
            "score": results[1].ravel(),
        }
    )


def top_k(
    queries: DataFrame, corpus: DataFrame, k: int, block_postings: int = BLOCK_POSTINGS
) -> DataFrame:
    """Return up to `k` top matches in `corpus` per query, excluding itself, as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs are sparse vectors from `quantize_embeddings`; missing terms count as 0. Ranks start at 1, and ties
    are broken by the smaller id. Scores are exact as long as they fit in 64 bits.

    Each pair of query block and corpus block is scored independently and emits only its local top matches.
    """

    def count_blocks(vectors: DataFrame) -> int:
        n_postings = vectors.agg(F.sum(size("terms") + 1)).first()[0] or 1
        return math.ceil(n_postings / block_postings)

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    n_query_blocks = count_blocks(queries)
    n_corpus_blocks = count_blocks(corpus)
    # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
    columns = {name: name for name in ("vec_id", "terms", "weights")}
    block_keys = ("query_block", "row_block")
    blocked_queries = project(
        queries,
        **columns,
        query_block=hash_to_block(n_query_blocks),
        row_block=explode_blocks(n_corpus_blocks),
    )
    blocked_corpus = project(
        corpus,
        **columns,
        query_block=explode_blocks(n_query_blocks),
        row_block=hash_to_block(n_corpus_blocks),
    )
    # Fetch k + 1 matches, since one of them may be the query itself.
    candidates = (
        blocked_queries.groupBy(*block_keys)
        .cogroup(blocked_corpus.groupBy(*block_keys))
        .applyInArrow(
            lambda query_block, corpus_block: _search_block(
                query_block, corpus_block, k + 1
            ),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    ranked = top_per_group(
        candidates.filter("query_id != vec_id"),
        "query_id",
        [desc("score"), "vec_id"],
        k,
    )
    return ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")
