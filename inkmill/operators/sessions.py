"""Sessionize rows by inactivity gap, scaling to any number of rows per key or session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from inkmill.functions.text import or_default
from inkmill.functions.values import epoch_seconds, seconds_between
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import lookup
from inkmill.operators.materialize import save
from inkmill.operators.ordering import with_row_position


def with_sessions(
    df: DataFrame, key: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Add a 1-based `session` number per key. A gap of more than `gap_seconds` between rows starts a new session.

    Spark's `session_window` merges all rows of a key in one task. Instead, rows are grouped into time buckets as wide
    as the gap, so each bucket belongs to one session. Only each bucket's first and last timestamps are sorted, and
    session numbers are joined back by bucket. `df` is read twice; keys and timestamps must not be null.
    """
    if gap_seconds < 1:
        raise ValueError(f"An idle gap is at least one second, not {gap_seconds}")
    bucketed_df = df.withColumn("_cell", floor(epoch_seconds(time_col) / gap_seconds))
    buckets = bucketed_df.groupBy(*key, "_cell").agg(
        *named(_first=F.min(time_col), _last=F.max(time_col))
    )
    is_new_session = or_default(
        seconds_between("previous._last", "_first") > gap_seconds, True
    )
    flagged_df = project(
        with_row_position(buckets, key, ["_cell"], ["_last"]),
        *key,
        "_cell",
        _opens=is_new_session.cast("int"),
    )
    sessions = project(
        with_row_position(flagged_df, key, ["_cell"], running="_opens"),
        *key,
        "_cell",
        session="running_total",
    )
    return lookup(bucketed_df, save(sessions), [*key, "_cell"]).drop("_cell")
