"""Reconstruct collector runs by sessionizing the fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    md5,
    try_divide,
)

from inkmill.functions.text import or_default
from inkmill.functions.values import iso_text, seconds_between
from inkmill.jobs import job
from inkmill.operators.columns import named
from inkmill.operators.keyed import lookup
from inkmill.operators.sessions import with_sessions
from inkmill.sources.collections import read
from inkmill.sources.store import Store

RUN_KEY = ("source", "run")


def compute_run_metrics(requests: DataFrame) -> DataFrame:
    """Compute per-run metrics from deduplicated requests, pre-aggregating by URL to reduce skew from long runs."""
    url_stats = requests.groupBy(*RUN_KEY, "url").agg(
        *named(
            first=F.min("fetched_at"), last=F.max("fetched_at"), requests=count("*")
        ),
        bool_or(col("http_code").eqNullSafe(200)).alias("is_done"),
    )
    started_at = F.min("first")
    ended_at = F.max("last")
    done_count = count_if("is_done")
    elapsed_seconds = seconds_between(started_at, ended_at)
    return url_stats.groupBy(*RUN_KEY).agg(
        *named(
            trace_id=md5(concat_ws(" ", iso_text(started_at), "source")),
            started_at=started_at,
            ended_at=ended_at,
            elapsed_ms=floor(elapsed_seconds * 1000).cast("bigint"),
            requests=F.sum("requests"),
            done=done_count,
            failed=count("*") - done_count,
            per_second=or_default(
                try_divide(done_count, elapsed_seconds.cast("double")), 0.0
            ),
        )
    )


@job
def collector_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    idle_seconds: int = 1800
) -> DataFrame:
    """Sessionize each source's requests into runs, and compute each run's trace id, duration and throughput.

    A run ends when the gap between requests exceeds `idle_seconds`. A URL is done if it returned HTTP 200 during
    the run, and failed otherwise. The trace id is a hash of the source and run start time, so it is stable as newer
    requests are appended to the log. `fetch_traces` maps every request to its trace id.
    """
    store = Store(spark, store_dir)
    fetch_log = read(spark, data_dir, "fetch_log").select(
        "fetch_id", "source", "fetched_at", "url", "http_code"
    )
    requests = with_sessions(
        fetch_log, ["source"], "fetched_at", idle_seconds
    ).withColumnRenamed("session", "run")
    runs = store.table("collector_runs").replace(
        compute_run_metrics(requests.distinct())
    )
    traces = lookup(requests, runs.select(*RUN_KEY, "trace_id"), RUN_KEY)
    store.table("fetch_traces").replace(
        traces.select("fetch_id", "trace_id").distinct()
    )
    return runs
