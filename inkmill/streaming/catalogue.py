"""Streaming jobs over catalogue documents: the snapshot log and each work's chapter release cadence."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.documents import SNAPSHOT_ORDER, is_snapshot, is_valid, snapshots
from inkmill.plans.warehouse.facts import flatten_chapters
from inkmill.plans.warehouse.mart import days_per_chapter
from inkmill.sources.collections import read_stream
from inkmill.sources.store import Store
from inkmill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def _merge_snapshot_stats(rows: DataFrame) -> DataFrame:
    """Merge partial aggregates into each work's snapshot count and its first and last snapshots."""
    aggregates = named(
        snapshots=F.sum("snapshots"), first=F.min("first"), last=F.max("last")
    )
    return rows.groupBy("manga_id").agg(*aggregates)


def _merge_chapter_patterns(rows: DataFrame) -> DataFrame:
    """Merge partial aggregates into each work's chapter count, publication date range and release cadence."""
    num_chapters = F.sum("num_chapters")
    first_publish_at = F.min("first_publish_at")
    last_publish_at = F.max("last_publish_at")
    aggregates = named(
        num_chapters=num_chapters,
        first_publish_at=first_publish_at,
        last_publish_at=last_publish_at,
        avg_days_between_chapters=days_per_chapter(
            first_publish_at, last_publish_at, num_chapters
        ),
    )
    return rows.groupBy("manga_id").agg(*aggregates)


@job
def stream_snapshot_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append each new snapshot to `snapshot_log` once, and maintain each work's first and latest statistics.

    Statistics documents that aren't valid snapshots are written to `snapshot_rejects`.
    """
    store = Store(spark, store_dir)
    log_table = store.table("snapshot_log", "stat_id")
    rejects_table = store.table("snapshot_rejects", "_id")
    stats_table = store.table("snapshot_figures", "manga_id")

    def log_snapshots(batch_df: DataFrame, batch_label: str) -> None:
        inserted_df = log_table.insert_absent(snapshots(batch_df), batch_label)
        snapshot = struct(*SNAPSHOT_ORDER, "follows", "rating_avg")
        partial_stats_df = project(
            inserted_df, "manga_id", snapshots=lit(1), first=snapshot, last=snapshot
        )
        stats_table.merge(partial_stats_df, _merge_snapshot_stats, batch_label)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        write_rejects = partial(
            rejects_table.insert_absent, batch_df.filter(~is_snapshot()), batch_label
        )
        run_concurrently(
            spark, partial(log_snapshots, batch_df, batch_label), write_rejects
        )

    return project(
        run_stream(
            read_stream(spark, data_dir, "stat_docs", pace.files_per_batch),
            process_batch,
            stats_table,
            pace,
        ),
        "manga_id",
        "snapshots",
        first_snapshot_time="first.snapshot_time",
        last_snapshot_time="last.snapshot_time",
        first_follows="first.follows",
        last_follows="last.follows",
        last_rating="last.rating_avg",
    )


@job
def stream_chapter_patterns(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each work's chapter count and release cadence, counting duplicate chapters only once."""
    store = Store(spark, store_dir)
    patterns_table = store.table("chapter_patterns", "manga_id")
    seen_table = store.table("chapters_seen", "manga_id", "chapter_id")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        inserted_df = seen_table.insert_absent(
            batch_df.select(*seen_table.key).distinct(), batch_label
        )
        # Duplicates don't increase the chapter count, but their dates may differ and can extend the date range.
        dates_df = project(
            batch_df,
            "manga_id",
            first_publish_at="publish_at",
            last_publish_at="publish_at",
        )
        counts_df = project(inserted_df, "manga_id", num_chapters=lit(1))
        patterns_table.merge(
            dates_df.unionByName(counts_df, allowMissingColumns=True),
            _merge_chapter_patterns,
            batch_label,
        )

    documents_df = read_stream(
        spark, data_dir, "chapter_docs", pace.files_per_batch
    ).filter(is_valid("chapter_docs"))
    return run_stream(
        flatten_chapters(documents_df).select(*seen_table.key, "publish_at"),
        process_batch,
        patterns_table,
        pace,
    )
