"""Success rate and throughput reports for the collectors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    nullifzero,
    try_divide,
)

from inkmill.functions.lists import entry_count
from inkmill.functions.text import present
from inkmill.functions.values import seconds_between, week_start
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.plans.sites.records import is_successful
from inkmill.sources.collections import read
from inkmill.sources.store import Store

SECONDS_PER_DAY = 86_400


def aggregate_attempts_by_status(source_records: DataFrame) -> DataFrame:
    """Aggregate attempt, review and recommendation counts by source and status."""
    attempts = project(
        source_records,
        "record_id",
        "source",
        "status",
        reviews=entry_count("reviews.reviewId"),
        recommendations=entry_count("recommendations.id"),
        described=present("main.title") | present("main.synopsis"),
    ).distinct()
    has_entries = col("reviews") + col("recommendations") > 0
    aggregates = named(
        records=count("*"),
        with_reviews=count_if(col("reviews") > 0),
        successes=count_if(is_successful() | has_entries),
        working=count_if(col("described") | has_entries),
        total_reviews=F.sum("reviews"),
        total_recommendations=F.sum("recommendations"),
    )
    return attempts.groupBy("source", "status").agg(*aggregates)


@job
def source_run_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report success rates and content counts per source, and write a breakdown by status to `source_statuses`.

    An attempt is a success if it fetched its work or returned a review or recommendation. It counts as `working`
    if it returned a review, recommendation, title or synopsis. A gap between the two rates suggests stale selectors.
    """
    by_status = aggregate_attempts_by_status(read(spark, data_dir, "source_records"))

    def percent_of_records(count_column: str) -> Column:
        return F.sum(count_column) * 100.0 / F.sum("records")

    metrics = named(
        records=F.sum("records"),
        ok_records=expr("sum(IF(status = 'ok', records, 0))"),
        with_reviews=F.sum("with_reviews"),
        successes=F.sum("successes"),
        success_rate=percent_of_records("successes"),
        working=F.sum("working"),
        working_rate=percent_of_records("working"),
        total_reviews=F.sum("total_reviews"),
        total_recommendations=F.sum("total_recommendations"),
        # Any attempt with reviews or recommendations is a success, so only successes contribute to the totals.
        avg_reviews=try_divide(F.sum("total_reviews"), F.sum("successes")),
        avg_recommendations=try_divide(
            F.sum("total_recommendations"), F.sum("successes")
        ),
    )
    return (
        Store(spark, store_dir)
        .table("source_statuses")
        .replace(by_status)
        .groupBy("source")
        .agg(*metrics)
    )


@job
def fetch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report URL throughput and the estimated time to fetch pending URLs, per source and request kind.

    A URL is done once it has returned HTTP 200. Throughput is measured over the interval between the first and
    last requests.
    """
    requests = (
        read(spark, data_dir, "fetch_log").drop("body", "source_id", "page").distinct()
    )
    url_stats = requests.groupBy("source", "kind", "url").agg(
        *named(
            requests=count("*"),
            is_done=count_if(col("http_code") == 200) > 0,
            first_at=F.min("fetched_at"),
            last_at=F.max("fetched_at"),
            total_ms=F.sum("elapsed_ms"),
            timed=count("elapsed_ms"),
        )
    )
    done_count = count_if("is_done")
    pending_count = count_if(~col("is_done"))
    elapsed_seconds = seconds_between(F.min("first_at"), F.max("last_at")).cast(
        "double"
    )
    urls_per_hour = try_divide(done_count * 3600.0, elapsed_seconds)
    metrics = named(
        requests=F.sum("requests"),
        done=done_count,
        pending=pending_count,
        elapsed_seconds=elapsed_seconds,
        avg_elapsed_ms=try_divide(F.sum("total_ms"), F.sum("timed")),
        per_hour=urls_per_hour,
        per_day=urls_per_hour * 24,
        eta_hours=try_divide(pending_count, urls_per_hour),
    )
    return url_stats.groupBy("source", "kind").agg(*metrics)


@job
def throughput_comparison(
    spark: SparkSession, data_dir: str, *, daily_goal: int = 87_000
) -> DataFrame:
    """Report the time per URL and its week-over-week improvement, per source, request kind and week.

    The previous week is the most recent earlier week with requests. `meets_goal` indicates whether a full day at
    this rate would cover `daily_goal` URLs.
    """
    elapsed_seconds = seconds_between(F.min("fetched_at"), F.max("fetched_at")).cast(
        "double"
    )
    weekly_stats = (
        read(spark, data_dir, "fetch_log")
        .groupBy("source", "kind", week_start("fetched_at").alias("week_start"))
        .agg(*named(targets=count_distinct("url"), elapsed_seconds=elapsed_seconds))
    )
    seconds_per_url = nullifzero("elapsed_seconds") / col("targets")
    week_window = Window.partitionBy("source", "kind").orderBy("week_start")
    previous_seconds_per_url = lag(seconds_per_url).over(week_window)
    return project(
        weekly_stats,
        *weekly_stats.columns,
        seconds_per_target=seconds_per_url,
        daily_capacity=SECONDS_PER_DAY / seconds_per_url,
        meets_goal=SECONDS_PER_DAY / seconds_per_url >= daily_goal,
        previous_week=lag("week_start").over(week_window),
        percent_faster=100
        * (previous_seconds_per_url - seconds_per_url)
        / previous_seconds_per_url,
    )
