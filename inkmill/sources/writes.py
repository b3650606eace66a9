"""List the numbered write directories of a stored table or export, and determine which are committed.

Each directory is named `<number>-<mode>` or `<number>-<mode>-<label>`, and is committed once it contains `_SUCCESS`.
"""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

from inkmill.sources import files

# Writes with this label prefix are committed only once the marker at `commit_marker_path` also exists.
JOINT_WRITE_LABEL = "joint"


class Write(NamedTuple):
    """A write directory. A compaction supersedes earlier writes numbered `since` or higher, and may be bucketed by key."""

    number: int
    mode: str
    label: str
    folder: str
    since: int
    buckets: int


def compaction_label(since: int, buckets: int) -> str:
    """Encode `since` and `buckets` as a label that `list_writes` can parse."""
    return f"since{since}in{buckets}"


def commit_marker_path(parent_dir: str, label: str) -> str:
    """Return the path of the marker file that commits a multi-table write under `parent_dir`."""
    return f"{parent_dir}/_commits/{label}"


def list_writes(spark: SparkSession, path: str) -> list[Write]:
    """List all writes under `path`, committed or not, oldest first, using a single directory listing."""
    writes = []
    for folder in files.glob_paths(spark, f"{path}/[0-9]*"):
        version, mode, *label = folder.rpartition("/")[2].split("-", 2)
        compaction_match = re.fullmatch(r"since(\d+)in(\d+)", "".join(label))
        since, buckets = (
            compaction_match.groups()
            if compaction_match
            else (0 if mode == "replace" else version, 1)
        )
        writes.append(
            Write(int(version), mode, "".join(label), folder, int(since), int(buckets))
        )
    return writes


def counts(spark: SparkSession, write: Write) -> bool:
    """Return whether a write is committed, including any multi-table write it belongs to."""
    marker_path = commit_marker_path(write.folder.rsplit("/", 2)[0], write.label)
    is_committed = not write.label.startswith(JOINT_WRITE_LABEL) or files.exists(
        spark, marker_path
    )
    return is_committed and files.exists(spark, f"{write.folder}/_SUCCESS")


def current(spark: SparkSession, path: str) -> list[Write]:
    """Return the writes in the current snapshot at `path`, oldest first. Superseded directories aren't inspected."""
    active_writes: list[Write] = []
    for write in reversed(list_writes(spark, path)):
        if (not active_writes or write.number < active_writes[0].since) and counts(
            spark, write
        ):
            active_writes.insert(0, write)
    return active_writes
