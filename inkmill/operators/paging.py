"""Apply pagination stop conditions to many listings at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from inkmill.operators.keyed import lookup


def pages_read(
    df: DataFrame, key: Sequence[str], is_last: Column | None = None, patience: int = 1
) -> DataFrame:
    """Return the rows on the pages reached by paginating each listing sequentially from `page` 1.

    Pagination stops after a page where `is_last` is true, or after `patience` consecutive missing pages. The final
    page is the lowest one with no reachable successor, which is found by aggregation to avoid sorting a listing.
    `df` is read twice.
    """
    df = df.filter("page >= 1")
    stop_condition = lit(False) if is_last is None else is_last
    # Explode each page into itself and the pages it is reachable from. Page 0 marks the start of pagination.
    page_links = df.select(
        *key,
        "page",
        stop_condition.alias("last"),
        explode(expr(f"sequence(page - {patience}, page)")).alias("at"),
    )
    page_flags = page_links.groupBy(*key, "at").agg(
        expr(
            "bool_or(page = at) AND (bool_or(page = at AND last) OR NOT bool_or(page > at))"
        ).alias("ends")
    )
    final_pages = (
        page_flags.groupBy(*key)
        .agg(
            expr("min(at) FILTER (WHERE ends)").alias("_end"),
            expr("bool_or(at = 0)").alias("_starts"),
        )
        .filter("_starts")
    )
    return (
        lookup(df, final_pages, key, "inner")
        .filter("page <= _end")
        .drop("_end", "_starts")
    )
