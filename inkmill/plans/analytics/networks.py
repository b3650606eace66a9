"""Graph analytics on the links between works: franchises, reading order and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count

from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.graphs import (
    connected_components,
    compute_depths_from_roots,
    page_rank,
)
from inkmill.operators.keyed import get_latest_per_key, lookup, union_all
from inkmill.plans.sites.records import RECORD_ORDER
from inkmill.plans.warehouse.bridges import related_entries
from inkmill.sources.collections import read


def extract_work_links(related_docs: DataFrame) -> DataFrame:
    """Return the edges from a `source` work to a `target` work, with the target's relation to the source."""
    links = related_entries(related_docs).filter(
        "entity_type = 'manga' AND entity_id != ''"
    )
    return project(
        links, "relation_type", source="related_group_id", target="entity_id"
    )


@job
def franchise_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each work to a franchise: its connected component over all link types, identified by the smallest ID.

    Links are treated as undirected and may point to works that aren't stored. An unlinked work is its own franchise.
    """
    related_docs = read(spark, data_dir, "related_docs")
    components = connected_components(extract_work_links(related_docs))
    assignments = union_all(
        [
            project(related_docs, manga_id="_id", franchise_id="_id"),
            project(components, manga_id="component", franchise_id="component"),
            project(components, manga_id="node", franchise_id="component"),
        ]
    )
    members = assignments.groupBy("manga_id").agg(
        F.min("franchise_id").alias("franchise_id")
    )
    return lookup(
        members,
        members.groupBy("franchise_id").agg(count("*").alias("franchise_size")),
        "franchise_id",
    )


@job
def sequel_reading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work in a series with its root work and its depth in the sequel graph.

    A sequel link and the reverse prequel link are the same edge. A work reachable from several roots is assigned
    the nearest one. Works reachable only from a cycle have a null `start_id` and `depth`.
    """
    links = extract_work_links(read(spark, data_dir, "related_docs"))
    edges = links.filter(
        "source != target AND relation_type IN ('sequel', 'prequel')"
    ).selectExpr(
        "IF(relation_type = 'sequel', source, target) AS source",
        "IF(relation_type = 'sequel', target, source) AS target",
    )
    return compute_depths_from_roots(edges).selectExpr(
        "node AS manga_id", "start AS start_id", "int(depth) AS depth"
    )


def extract_recommendation_links(source_records: DataFrame) -> DataFrame:
    """Return each `mal` work as a `node`, with the other works that its latest successful record recommends."""
    mal_records = source_records.filter(
        "source IN ('mal', 'mal_api') AND status = 'ok' AND source_id != ''"
    )
    target_ids = F.filter(
        "recommendations.id",
        lambda target: (target != "") & (target != col("source_id")),
    )
    links = project(
        mal_records, *RECORD_ORDER, node="source_id", targets=array_distinct(target_ids)
    )
    return get_latest_per_key(links, "node", RECORD_ORDER).drop(*RECORD_ORDER)


@job
def recommendation_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of each `mal` work in the graph of reader recommendations.

    Recommendations from highly ranked works carry more weight, so the score is more informative than the raw
    in-degree, `recommended_by`. The scores sum to 1.
    """
    ranks = page_rank(
        extract_recommendation_links(read(spark, data_dir, "source_records")),
        damping,
        iterations,
    )
    return project(ranks, mal_id="node", recommended_by="incoming", score="score")
