"""Apply a Python function to a string column in Arrow batches."""

import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_text_values(
    texts: Column, func: Callable[[str], Any], return_type: DataType
) -> Column:
    """Apply `func` to each non-null string and return a column of `return_type`.

    If `func` rejects a value as malformed or too deeply nested, the result is null instead of a job failure.
    """
    # Pickle the function by value so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    arrow_type = to_arrow_type(return_type)

    def try_apply(text: pa.Scalar) -> Any:
        try:
            return func(text.as_py()) if text.is_valid else None
        except (ValueError, RecursionError):
            return None

    @arrow_udf(return_type)
    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(try_apply, batch), arrow_type)

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into downstream filters and evaluate it twice.
    return map_batch.asNondeterministic()(make_valid_utf8(texts))
