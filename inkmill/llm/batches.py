"""Pass text to NumPy code in size-limited Arrow batches. Null text is passed as an empty string."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from inkmill.functions.text import ColumnOrName
from inkmill.llm.arrays import runs

# Intermediate arrays are roughly a dozen times the size of the input text. A per-row overhead accounts for short texts.
BATCH_BYTES = 2 << 20
ROW_BYTES = 256

# Several copies of each transferred batch are held in memory, in both the JVM and the Python worker.
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 * BATCH_BYTES


def to_valid_utf8(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return make_valid_utf8(coalesce(text, lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `TRANSFER_BYTES`, unless the session already has an explicit limit."""
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, TRANSFER_BYTES)


def _batch_boundaries(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    num_batches = round(sizes.sum() / batch_bytes)
    return zip(*runs(np.cumsum(sizes) * num_batches // (sizes.sum() + 1)))


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `batch_bytes` of `text`. A single text is never split."""
    return (
        batch.slice(*span)
        for batch in batches
        for span in _batch_boundaries(batch["text"], batch_bytes)
    )


def map_text_batches(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to batches of text as an Arrow UDF, returning a column of the SQL type `return_type`.

    Each task gets its own copy of `func`, so it can keep state across batches.
    """
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in _batch_boundaries(texts):
                yield func(texts.slice(*span)).cast(arrow_type)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into downstream filters and evaluate it twice.
    return process_batches.asNondeterministic()(to_valid_utf8(text))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
