"""A quick look at a feed: any few rows, every column unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(table: DataFrame, n: int = 20) -> DataFrame:
    """Any `n` rows of `table` (fewer if it has fewer), nulls and repeats kept, in no order.

    `limit` stops scanning once it has the rows, so this is cheap on a table of any size.
    """
    return table.limit(n)
