"""Read and write JSON dumps: directories in which each file contains one JSON array of documents."""

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from inkmill.functions import json_arrays
from inkmill.functions.json_text import parse_json_value
from inkmill.functions.text import or_default
from inkmill.operators.columns import project
from inkmill.operators.materialize import save
from inkmill.session import apply_job_settings
from inkmill.sources import files

# Spark splits files across tasks at opening braces. Each block contains up to this many brace-delimited fragments.
FRAGMENTS_PER_BLOCK = 1000

_BLOCK_KEY = ["file", "split", "block"]
_BLOCK_LOCATION_SCHEMA = "file string, second bigint, split bigint, block bigint"
_BLANK_PATTERN = r"^[ \t\r\n]*+\z"
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)$"


def write_dump(
    documents: DataFrame,
    folder: str,
    documents_per_file: int = 5000,
    min_files: int = 1,
) -> None:
    """Write documents as JSON arrays, one document per line, omitting the store key `_id`.

    An array can't be split across tasks, so documents are hash-partitioned by their unique key into files of
    roughly `documents_per_file` documents each.
    """
    file_count = max(min_files, math.ceil(documents.count() / documents_per_file))
    line = to_json(struct(*(name for name in documents.columns if name != "_id")))
    (
        documents.select(
            pmod(xxhash64("_id"), file_count).alias("file"), line.alias("line")
        )
        .groupBy("file")
        .agg(
            concat(
                lit("[\n"), array_join(collect_list("line"), ",\n"), lit("\n]")
            ).alias("text")
        )
        .select("text")
        .write.option("maxRecordsPerFile", 1)
        .text(folder)
    )


def _summarize_blocks(fragments_df: DataFrame) -> DataFrame:
    """Group fragments into `text` blocks, each with its `_BLOCK_LOCATION_SCHEMA` columns and `json_arrays.summary`."""
    summarize = json_arrays.summary
    block_size = FRAGMENTS_PER_BLOCK
    columns = [
        "file",
        "second",
        "split",
        "block",
        "text",
        "quotes",
        "if_outside",
        "if_inside",
    ]

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (file, mtime, split), split_rows in itertools.groupby(
            rows, lambda row: row[:3]
        ):
            fragments = (
                b"{" * (split > 0 or index > 0) + row[3]
                for index, row in enumerate(split_rows)
            )
            for block, text in enumerate(
                map(b"".join, itertools.batched(fragments, block_size))
            ):
                yield pa.record_batch(
                    [
                        [value]
                        for value in (file, mtime, split, block, text, *summarize(text))
                    ],
                    columns,
                )

    location_exprs = (
        "_metadata.file_path",
        "unix_seconds(_metadata.file_modification_time)",
        "_metadata.file_block_start",
    )
    output_schema = f"{_BLOCK_LOCATION_SCHEMA}, text binary, quotes bigint, if_outside bigint, if_inside bigint"
    return (
        fragments_df.selectExpr(*location_exprs, "binary(value)")
        .toDF(*columns[:3], "text")
        .mapInArrow(build_blocks, output_schema)
    )


def _split_at_array_delimiters(blocks_df: DataFrame) -> DataFrame:
    """Split each file's `text` into segments that each start at a top-level array delimiter.

    Segments are numbered by `position`. Position 0 is the text before the first delimiter.
    """
    split_text = json_arrays.pieces

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = map(
                split_text,
                *(batch[name].to_pylist() for name in ("text", "in_string", "depth")),
            )
            yield batch.select(range(4)).append_column(
                "pieces", pa.array(segments, pa.list_(pa.binary()))
            )

    # Each window partition covers an entire file, so pass only a few counters per block through the windows.
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_states_df = blocks_df.drop("text").withColumn(
        "in_string", or_default(F.sum("quotes").over(preceding_window), 0) % 2 == 1
    )
    depth = or_default(
        F.sum(expr("IF(in_string, if_inside, if_outside)")).over(preceding_window), 0
    )
    with_state_df = blocks_df.join(
        project(start_states_df, *_BLOCK_KEY, "in_string", depth=depth), _BLOCK_KEY
    )
    with_state_df = with_state_df.select(
        "file", "second", "split", "block", "text", "in_string", "depth"
    )
    split_df = save(
        with_state_df.mapInArrow(
            split_blocks, f"{_BLOCK_LOCATION_SCHEMA}, pieces array<binary>"
        ).withColumn("signs", size("pieces") - 1)
    )

    offsets_df = project(
        split_df,
        *_BLOCK_KEY,
        before=or_default(F.sum("signs").over(preceding_window), 0),
    )
    segments_df = split_df.join(offsets_df, _BLOCK_KEY).select(
        "*", posexplode("pieces").alias("at", "text")
    )
    segments_df = segments_df.withColumn("position", col("before") + col("at"))
    sorted_segments = sort_array(collect_list(struct("split", "block", "text")))
    merged_text = concat_ws("", sorted_segments["text"].cast("array<string>"))
    boundary_df = (
        segments_df.filter("at IN (0, signs)")
        .groupBy("file", "second", "position")
        .agg(merged_text.alias("text"))
    )
    return boundary_df.union(
        segments_df.filter("at NOT IN (0, signs)").selectExpr(
            "file", "second", "position", "string(text)"
        )
    )


def read_dump(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the elements of files that contain one well-formed JSON array, and the `file` paths of all other files.

    Each `element` is JSON text, returned with its `file`, the file's modification time (`second`) and its `position`.
    Files of any size are parsed in parallel: blocks are summarized, the summaries determine the parser state at the
    start of each block, and each block is then split independently.
    """
    apply_job_settings(spark)
    # Pickle the splitting code by value so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(json_arrays)
    fragments_df = spark.read.text(folder, lineSep="{", recursiveFileLookup=True)
    position = col("position")
    delimiter = col("sign")
    element = col("element")
    segments_df = _split_at_array_delimiters(
        save(_summarize_blocks(fragments_df))
    ).selectExpr(
        "file",
        "second",
        "position",
        "octet_length(text) AS length",
        "IF(position > 0, left(text, 1), '') AS sign",
        "substr(make_valid_utf8(text), IF(position > 0, 2, 1)) AS element",
    )
    is_element = (
        when(position == 1, delimiter == "[").otherwise(delimiter == ",")
        & parse_json_value(element).isNotNull()
    )
    classified_df = save(
        segments_df.withColumns(
            {"is_element": is_element, "is_blank": element.rlike(_BLANK_PATTERN)}
        )
    )

    # A valid file is one closed array, either empty or made up of valid elements, with only whitespace around it.
    validation_df = classified_df.groupBy("file").agg(
        F.sum("length").alias("length"),
        expr(
            """bool_or(position = 0 AND is_blank) AND max(IF(sign = ']' AND is_blank, position, -1)) = max(position)
            AND (count_if(is_element) = count(*) - 2 OR count(*) = 3 AND bool_or(sign = '[' AND is_blank))
            AS is_array"""
        ),
    )
    # The reader drops a byte order mark and a trailing `{`. That brace can only be detected from the file size.
    ends_in_brace = (col("bytes") - col("length")).isin(1, 4) & ~col("file").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    files_df = files.file_sizes_to_df(
        spark, files.list_file_sizes(spark, folder, fragments_df.inputFiles())
    ).join(validation_df, "file", "left")
    invalid_files_df = save(
        files_df.filter(expr("is_array IS NOT TRUE") | ends_in_brace).select("file")
    )
    elements_df = classified_df.filter("is_element").select(
        "file", "second", "position", "element"
    )
    return elements_df.join(invalid_files_df, "file", "left_anti"), invalid_files_df
