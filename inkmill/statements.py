"""DuckDB statements of what the jobs return, for checking a job against a second engine.

Each lies beside its job as `sql/<job>.sql` and reads the collections as views of the same names. The
statements share the shorthands and terms below, which are written out here to give self-contained queries.
"""

import re
from pathlib import Path

_IS_NUMBER_SQL = r"regexp_full_match(@, '-?[0-9]{1,15}(\.[0-9]+)?')"
_IS_TIMESTAMP_SQL = r"regexp_full_match(@, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

# Functions of one plain argument, which stands where the @ does.
SQL_MACROS = {
    "read_epoch": "CASE WHEN read_integer(@) BETWEEN 1 AND 9999999999 THEN epoch_ms(read_integer(@) * 1000) END",
    "read_integer": f"CASE WHEN {_IS_NUMBER_SQL} THEN try_cast(split_part(@, '.', 1) AS BIGINT) END",
    "read_number": f"CASE WHEN {_IS_NUMBER_SQL} THEN try_cast(@ AS DOUBLE) END",
    "read_time": f"CASE WHEN {_IS_TIMESTAMP_SQL} THEN try_cast(regexp_replace(@, 'Z$|[+-]..:..$', '') AS TIMESTAMP)"
    " - coalesce(try_cast(ltrim(regexp_extract(@, '[+-]..:..$'), '+') || ':00' AS INTERVAL), INTERVAL 0 DAY) END",
    "trimmed": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "collapsed": f"trim(regexp_replace(@, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')",
}

SHARED_CTES = """
works AS (FROM manga_docs WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id DESC) = 1),
creators AS (FROM creator_docs WHERE data.id <> '' QUALIFY rank() OVER (PARTITION BY data.id ORDER BY _id DESC) = 1),
chapters AS (SELECT *, coalesce(nullif(id, ''), _id) AS chapter_id FROM chapter_docs),
snapshots AS (
    SELECT _id AS stat_id, mangaId AS manga_id, read_epoch(snapshotTime) AS snapshot_time,
        read_time(stat_docs.fetched_at) AS fetched_at, read_integer(statistics.follows) AS follows,
        read_number(statistics.rating.average) AS rating_avg,
        read_number(statistics.rating.bayesian) AS rating_bayesian
    FROM stat_docs WHERE mangaId <> '' AND statistics IS NOT NULL AND snapshot_time IS NOT NULL
),
last_snapshots AS (
    FROM snapshots QUALIFY rank() OVER (PARTITION BY manga_id ORDER BY snapshot_time DESC, stat_id DESC) = 1
),
attempts AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, record_id) AS recency,
        coalesce(len(reviews), 0) AS review_count, coalesce(len(recommendations), 0) AS recommendation_count
    FROM (SELECT DISTINCT ON (record_id) * FROM source_records)
),
fetches AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, fetch_id) AS recency,
        CASE WHEN http_code = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM fetch_log)
),
visits AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, detail_id) AS recency
    FROM (SELECT DISTINCT ON (detail_id) * FROM video_details)
)
"""


def _expand_macros(statement: str) -> str:
    statement = f"WITH {SHARED_CTES}SELECT * FROM (\n{statement})"
    for name, body in SQL_MACROS.items():
        replacement = "(" + body.replace("\\", r"\\").replace("@", r"\1") + ")"
        statement = re.sub(rf"\b{name}\(([^()]*)\)", replacement, statement)
    return statement


def load_equivalent_statements(*folders: Path) -> dict[str, str]:
    """The statements under `folders`, by job. Without any, those of the library's batch jobs and streams."""
    folders = folders or [
        Path(__file__).with_name(package) for package in ("plans", "streaming")
    ]
    paths = sorted(path for folder in folders for path in folder.glob("**/sql/*.sql"))
    return {path.stem: _expand_macros(path.read_text("utf-8")) for path in paths}
