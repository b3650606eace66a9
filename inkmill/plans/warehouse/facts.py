"""Fact tables: chapters, statistics, and the snapshot time series for each work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inkmill.functions.text import or_default
from inkmill.functions.values import (
    read_epoch,
    read_integer,
    read_number,
    read_time,
    seconds_between,
)
from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.ordering import with_row_position
from inkmill.plans.documents import SNAPSHOT_ORDER, chapter_id, read_valid, snapshots
from inkmill.sources.collections import read


def flatten_chapters(chapter_docs: DataFrame, *kept: str) -> DataFrame:
    """Flatten chapter documents into fact rows, with the `kept` passthrough columns first."""
    return project(
        chapter_docs,
        *kept,
        doc_id="_id",
        chapter_id=chapter_id(),
        manga_id="mangaId",
        volume="attributes.volume",
        chapter="attributes.chapter",
        title="attributes.title",
        translated_language="attributes.translatedLanguage",
        external_url="attributes.externalUrl",
        is_unavailable="attributes.isUnavailable",
        publish_at=read_time("attributes.publishAt"),
        readable_at=read_time("attributes.readableAt"),
        created_at=read_time("attributes.createdAt"),
        updated_at=read_time("attributes.updatedAt"),
        pages=read_integer("attributes.pages"),
        version=read_integer("attributes.version"),
        fetched_at=read_time("fetched_at"),
    )


def flatten_statistics(stat_docs: DataFrame) -> DataFrame:
    """Flatten statistics documents into fact rows."""
    return project(
        stat_docs,
        stat_id="_id",
        manga_id="mangaId",
        snapshot_time=read_epoch("snapshotTime"),
        fetched_at=read_time("fetched_at"),
        source=or_default("source", ""),
        follows=read_integer("statistics.follows"),
        rating_avg=read_number("statistics.rating.average"),
        rating_bayesian=read_number("statistics.rating.bayesian"),
        unavailable_chapters_count=read_integer("statistics.unavailableChaptersCount"),
        comments_thread_id=read_integer("statistics.comments.threadId"),
        comments_replies_count=read_integer("statistics.comments.repliesCount"),
    )


def compute_snapshot_changes(stat_docs: DataFrame) -> DataFrame:
    """Compute the deltas between consecutive snapshots of each work."""
    snapshots_df = snapshots(stat_docs)
    return project(
        with_row_position(
            snapshots_df,
            ["manga_id"],
            SNAPSHOT_ORDER,
            previous=["snapshot_time", "follows", "rating_avg"],
        ),
        *snapshots_df.columns,
        previous_rating_avg="previous.rating_avg",
        follows_change=col("follows") - col("previous.follows"),
        seconds_since=seconds_between("previous.snapshot_time", "snapshot_time").cast(
            "bigint"
        ),
    )


@job
def fact_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per chapter document that has a work ID."""
    return flatten_chapters(read_valid(spark, data_dir, "chapter_docs"))


@job
def fact_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per statistics document that has a work ID and metrics."""
    return flatten_statistics(read_valid(spark, data_dir, "stat_docs"))


@job
def fact_manga_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's snapshots, with the change in follows and time elapsed since the previous snapshot.

    A snapshot with an unparseable follow count is retained, so its delta and the next snapshot's delta are null.
    """
    return compute_snapshot_changes(read(spark, data_dir, "stat_docs"))
