"""Mix sources to target weights with Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997), using only built-in DataFrame functions.

A source whose target is 2.3 times its size contributes two guaranteed copies of every document, plus a sample for the
remaining 0.3. A document's inclusion probability is proportional to its priority; if it reaches 1, the extra copy is
guaranteed too. The remaining documents are ranked by random odds divided by their inclusion odds, and the lowest ranks
form the sample. The sample size is fixed in advance, in the same unit as the document sizes: words, or documents if
every size is 1. Each source therefore deviates from its target by at most half a document.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from inkmill.llm.frames import materialize, materialize_with_metrics
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import lookup
from inkmill.operators.ordering import with_row_position

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str, float], otherwise: float = 0.0) -> Weighting:
    """Return a weighting that looks up weights by source name. Null and unlisted sources default to `otherwise`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(
            *(
                lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source"), lit(otherwise))
        )

    return add_weights


def cyclic_weights(period: int) -> Weighting:
    """Return a weighting that cycles through the weights 1 to `period` over sources sorted by name, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_position(
            sources.withColumn("unnamed", isnull("source")), [], ["unnamed", "source"]
        )
        return project(
            numbered, *sources.columns, weight=(col("position") - 1) % period + 1
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The total target is `share` times the corpus size, split across sources by `weighting`.

    Each document is emitted at most `max_copies` times. `size` is a SQL expression over the document's columns, and
    `priority` is a SQL expression over `size` and the `document` struct. The default priority makes short fragments
    less likely to be sampled than full texts.
    """

    weighting: Weighting
    share: float = 1.0
    max_copies: int = 3
    size: str = f"regexp_count(text, r'{WORD_PATTERN}')"
    priority: str = "log1p(size)"
    seed: int = 0


def _measure_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sampling columns, nesting the input columns in a `document` struct to avoid name collisions."""
    sized = documents.selectExpr(
        "struct(*) AS document", f"greatest(bigint({config.size}), 0) AS size"
    )
    random_bits = shiftrightunsigned(xxhash64("document.doc_id", lit(config.seed)), 12)
    return project(
        sized,
        "document",
        "size",
        doc_id="document.doc_id",
        source="document.source",
        source_key=coalesce(concat(lit("="), "document.source"), lit("")),
        priority=expr(f"greatest(double({config.priority}), 0)"),
        random=(random_bits + 0.5) / 2**52,
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` size, iteratively redistributing the shortfall of capped sources by weight."""
    sources, _, total_size = materialize_with_metrics(
        config.weighting(sources), F.sum("source_size")
    )
    max_target = col("source_size") * float(config.max_copies)
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= max_target
        aggregates = F.sum(when(is_capped, max_target)), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_size, uncapped_weight = sources.agg(*aggregates).first()
        updated = (
            (config.share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if updated <= size_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * size_per_weight, max_target)
            )
        size_per_weight = updated


def _rank_documents(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the source's columns, guaranteed copies (`certain`) and, if an extra copy is possible, the Pareto `rank`."""
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    base_copies = floor(sampling_rate)
    prob = coalesce(
        try_divide((sampling_rate - base_copies) * col("priority"), "mean_priority"),
        lit(0.0),
    )
    rank = (col("random") / (1 - col("random"))) / (prob / (1 - prob))
    return lookup(doc_stats, sources.drop("source"), "source_key").withColumns(
        {
            "certain": base_copies + (prob >= 1).cast("int"),
            "rank": when((prob > 0) & (prob < 1), rank),
        }
    )


def _compute_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the rank and id of the first excluded document as `cutoff`, for each source whose sample excludes any.

    To avoid a full sort, a source's n documents are aggregated into about sqrt(n) rank slices, and only the slice in
    which the target is reached is sorted. That slice lies near rank 1, where slices hold about sqrt(n) documents.
    """
    slice_index = floor(col("rank") / (1 + col("rank")) * sqrt("source_documents"))
    sliced = ranked.withColumn("slice", slice_index)
    source_window = Window.partitionBy("source_key")
    slice_stats = sliced.groupBy("source_key", "slice", "target").agg(
        expr("sum(IF(rank IS NULL, 0, size)) AS offered"),
        expr("sum(certain * size) AS given"),
        expr("min(rank) AS rank"),
    )
    cumulative_size = F.sum("given").over(source_window) + F.sum("offered").over(
        source_window.orderBy("slice")
    )
    slice_stats = slice_stats.withColumn(
        "wanted", col("target") - cumulative_size + col("offered")
    )
    over_target = materialize(
        slice_stats.filter("slice IS NOT NULL AND wanted < offered")
    )
    boundary_slices = over_target.filter("wanted >= 0").select(
        "source_key", "slice", "wanted"
    )

    midpoint = (
        F.sum("size").over(source_window.orderBy("rank", "doc_id")) - col("size") / 2
    )
    boundary_docs = lookup(
        sliced, boundary_slices, ["source_key", "slice"], "inner"
    ).withColumn("middle", midpoint)
    # If the whole boundary slice is sampled, the cutoff is the next slice's minimum rank. Its null id sorts first.
    excluded_slices = over_target.filter("wanted < 0").selectExpr(
        "source_key", "rank", "NULL"
    )
    excluded = (
        boundary_docs.filter("middle > wanted")
        .select("source_key", "rank", "doc_id")
        .union(excluded_slices)
    )
    return excluded.groupBy("source_key").agg(
        F.min(struct("rank", "doc_id")).alias("cutoff")
    )


def _build_sampling_plan(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with the statistics, target and cutoff that determine each document's copy count."""
    sources = doc_stats.groupBy("source_key", "source").agg(
        *named(
            source_size=F.sum("size"),
            source_documents=count("*"),
            # Sum as decimals so that the summation order can't affect which documents are sampled.
            mean_priority=expr(
                "try_divide(double(sum(CAST(priority * size AS DECIMAL(38, 9)))), sum(size))"
            ),
        )
    )
    sources = _with_targets(sources, config)
    return materialize(
        sources.join(
            _compute_cutoffs(_rank_documents(doc_stats, sources)), "source_key", "left"
        )
    )


def _with_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    is_sampled = expr(
        "rank IS NOT NULL AND (cutoff IS NULL OR struct(rank, doc_id) < cutoff)"
    )
    return _rank_documents(doc_stats, plan).withColumn(
        "copies", (col("certain") + is_sampled.cast("int")).cast("int")
    )


def allocate_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size`, its source's `source_size` and `target`, and its `copies` count.

    Random values depend only on the id and seed, so reruns are deterministic; ties go to the smaller id. A null source
    is treated like any other. Null text has size 0, and a source of size 0 yields no copies. Every row counts towards
    its source; rows with the same id, including null, share a random value. Other columns are ignored.
    """
    doc_stats = materialize(_measure_documents(documents, config).drop("document"))
    allocated = _with_copies(doc_stats, _build_sampling_plan(doc_stats, config))
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row of `documents` once per copy assigned by `allocate_copies`, preserving all columns."""
    doc_stats = _measure_documents(documents, config)
    allocated = _with_copies(
        doc_stats, _build_sampling_plan(materialize(doc_stats.drop("document")), config)
    )
    return allocated.select("document", explode(array_repeat(lit(0), "copies"))).select(
        "document.*"
    )
