"""Migration of documents from legacy schemas to the current schema.

Each `repair_*` function returns the full collection with a `repaired` flag column. Valid and unrecoverable
documents pass through unchanged.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, get, isnotnull, lit, when

from inkmill.functions.text import present
from inkmill.jobs import job
from inkmill.operators.columns import named, project, struct_of
from inkmill.operators.keyed import union_all
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.documents import rejection_reason, related_ids
from inkmill.sources.collections import read
from inkmill.sources.store import Store

# The `type` of the entities in each collection.
ENTITY_TYPES = {
    "creator_docs": "author",
    "cover_docs": "cover_art",
    "group_docs": "scanlation_group",
}


def _apply_repairs(
    docs: DataFrame, is_repairable: Column, **repairs: Column
) -> DataFrame:
    flagged = docs.withColumn("repaired", is_repairable)
    return flagged.withColumns(
        {
            name: when(col("repaired"), value).otherwise(col(name))
            for name, value in repairs.items()
        }
    )


def repair_chapters(chapter_docs: DataFrame) -> DataFrame:
    """Fill a missing `mangaId` from the chapter's relationships."""
    manga_id = get(related_ids("relationships", "manga"), 0)
    return _apply_repairs(
        chapter_docs, ~present("mangaId") & manga_id.isNotNull(), mangaId=manga_id
    )


def repair_statistics(stat_docs: DataFrame, manga_docs: DataFrame) -> DataFrame:
    """Fill a missing `mangaId` from the statistics document's `_id` when it matches the id of a stored work."""
    is_legacy = ~present("mangaId") & isnotnull("statistics")
    work_ids = project(
        manga_docs.filter("id != ''"), _id="id", is_work=lit(True)
    ).distinct()
    legacy_docs = stat_docs.filter(is_legacy).join(work_ids, "_id", "left")
    recovered = _apply_repairs(
        legacy_docs, isnotnull("is_work"), mangaId=col("_id")
    ).drop("is_work")
    return (
        stat_docs.filter(~is_legacy)
        .withColumn("repaired", lit(False))
        .unionByName(recovered)
    )


def repair_entities(docs: DataFrame, entity_type: str) -> DataFrame:
    """Nest the fields of flat creator, cover and group documents under `data`, using `_id` as the entity id."""
    data = struct_of(
        id="_id",
        type=lit(entity_type),
        attributes="attributes",
        relationships="relationships",
    )
    is_flat = ~present("data.id") & isnotnull("attributes")
    return _apply_repairs(
        docs, is_flat, data=data, attributes=lit(None), relationships=lit(None)
    )


def _identity_fields() -> dict[str, dict[str, Column | str]]:
    """Return the `manga_id` and `label` source columns for each collection in the current schema."""
    null_manga_id = lit(None).cast("string")
    return {
        "chapter_docs": {"manga_id": "mangaId", "label": "attributes.chapter"},
        "stat_docs": {"manga_id": "mangaId", "label": "statistics.follows"},
        "creator_docs": {"manga_id": null_manga_id, "label": "data.attributes.name"},
        "group_docs": {"manga_id": null_manga_id, "label": "data.attributes.name"},
        "cover_docs": {
            "manga_id": get(related_ids("data.relationships", "manga"), 0),
            "label": "data.attributes.fileName",
        },
    }


@job
def legacy_document_repair(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate five collections to the current schema and list the recovered documents.

    The collections are written to the store's `repaired` folder, which other jobs can use as their first data folder.
    """
    store = Store(spark, store_dir)
    repair_fns = {
        "chapter_docs": repair_chapters,
        "stat_docs": partial(
            repair_statistics, manga_docs=read(spark, data_dir, "manga_docs")
        ),
        **{
            name: partial(repair_entities, entity_type=entity_type)
            for name, entity_type in ENTITY_TYPES.items()
        },
    }
    observations = {name: Observation() for name in repair_fns}
    identity_fields = _identity_fields()

    def migrate_collection(name: str) -> DataFrame:
        docs = repair_fns[name](read(spark, data_dir, name)).observe(
            observations[name],
            *named(
                recovered=count_if("repaired"),
                unrecoverable=count(rejection_reason(name)),
            ),
        )
        recovered = store.table(f"repaired/{name}").replace(docs).filter("repaired")
        return project(
            recovered, collection=lit(name), doc_id="_id", **identity_fields[name]
        )

    recovered_dfs = run_concurrently(
        spark, *(partial(migrate_collection, name) for name in repair_fns)
    )
    store.report(
        "legacy_document_repair",
        {name: observation.get for name, observation in observations.items()},
    )
    return union_all(recovered_dfs)
