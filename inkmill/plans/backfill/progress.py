"""Load and save per-phase backfill progress in the store."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from inkmill.operators.columns import create_literal_df
from inkmill.sources.store import Store


class Progress(NamedTuple):
    """Whether a phase is complete, and the last id it processed."""

    completed: bool = False
    last_id: str | None = None


def load_progress(store: Store, phases: Iterable[str] = ()) -> dict[str, Progress]:
    """Load saved progress by phase. Any of `phases` with no saved progress defaults to not started."""
    table = store.table("backfill_progress")
    rows = table.read().collect() if table.exists() else []
    return dict.fromkeys(phases, Progress()) | {
        row.phase: Progress(row.completed, row.last_id) for row in rows
    }


def save_progress(store: Store, updates: Mapping[str, Progress]) -> DataFrame:
    """Upsert progress for the phases in `updates`, leaving other phases unchanged."""
    rows = [
        (phase, *progress)
        for phase, progress in (load_progress(store) | updates).items()
    ]
    progress_df = create_literal_df(
        store.spark, rows, "phase string, completed boolean, last_id string"
    )
    return store.table("backfill_progress").replace(progress_df)
